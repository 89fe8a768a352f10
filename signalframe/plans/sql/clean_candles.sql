-- Latest revision per bar (latest received_at, then larger candle_id), valid bars only,
-- with the number of distinct candle ids delivered for the bar.
WITH revs AS (
    SELECT series_id, open_time, count(DISTINCT candle_id) AS revisions
    FROM candles GROUP BY series_id, open_time
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, open_time ORDER BY received_at DESC, candle_id DESC) AS rn
    FROM candles
)
SELECT r.candle_id, r.series_id, r.symbol, r.venue, r.interval_s, r.open_time, r.open, r.high, r.low,
       r.close, r.volume, r.quote_volume, r.trade_count, r.received_at, CAST(v.revisions AS INTEGER) AS revisions
FROM ranked r JOIN revs v USING (series_id, open_time)
WHERE r.rn = 1
  AND isfinite(r.open) AND r.open > 0 AND isfinite(r.high) AND r.high > 0
  AND isfinite(r.low) AND r.low > 0 AND isfinite(r.close) AND r.close > 0
  AND r.high >= r.low
  AND epoch_us(r.open_time) % (CAST(r.interval_s AS BIGINT) * 1000000) = 0
