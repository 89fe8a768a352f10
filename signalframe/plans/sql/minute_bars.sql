-- One-minute OHLCV bars per symbol and venue from clean trades.
WITH u AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS rn FROM trades
), clean AS (
    SELECT *, date_trunc('minute', trade_time) AS bar_start,
           CASE WHEN lower(trim(side)) IN ('buy', 'sell') THEN lower(trim(side)) END AS nside
    FROM u WHERE rn = 1 AND isfinite(price) AND price > 0 AND isfinite(qty) AND qty > 0
)
SELECT symbol, venue, bar_start,
       first(price ORDER BY trade_time, trade_id) AS open,
       max(price) AS high, min(price) AS low,
       first(price ORDER BY trade_time DESC, trade_id DESC) AS close,
       sum(qty) AS volume, sum(price * qty) AS quote_volume, count(*) AS trade_count,
       coalesce(sum(qty) FILTER (WHERE nside = 'buy'), 0.0) AS buy_volume
FROM clean GROUP BY symbol, venue, bar_start
