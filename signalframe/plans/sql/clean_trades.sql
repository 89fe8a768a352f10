-- One row per valid trade id, side normalised, with the arrival delay in seconds.
WITH u AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS rn FROM trades
)
SELECT trade_id, symbol, venue, trade_time, received_at, price, qty,
       CASE WHEN lower(trim(side)) IN ('buy', 'sell') THEN lower(trim(side)) END AS side,
       is_maker, note,
       (epoch_us(received_at) - epoch_us(trade_time)) / 1e6 AS delay_s
FROM u
WHERE rn = 1 AND isfinite(price) AND price > 0 AND isfinite(qty) AND qty > 0
