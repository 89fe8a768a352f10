-- Vendor labels joined to clean bars.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, open_time ORDER BY received_at DESC, candle_id DESC) AS rn
    FROM candles
), clean AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND isfinite(open) AND open > 0 AND isfinite(high) AND high > 0 AND isfinite(low) AND low > 0
      AND isfinite(close) AND close > 0 AND high >= low
      AND epoch_us(open_time) % (CAST(interval_s AS BIGINT) * 1000000) = 0
)
SELECT l.series_id, l.open_time, l.horizon, c.close, l.label, l.labelled_at
FROM direction_labels l JOIN clean c USING (series_id, open_time)
WHERE l.label IS NOT NULL
