-- Vendor labels of both horizons at the last bar of every 64-close window (stride 16).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, open_time ORDER BY received_at DESC, candle_id DESC) AS rn
    FROM candles
), clean AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND isfinite(open) AND open > 0 AND isfinite(high) AND high > 0 AND isfinite(low) AND low > 0
      AND isfinite(close) AND close > 0 AND high >= low
      AND epoch_us(open_time) % (CAST(interval_s AS BIGINT) * 1000000) = 0
), p AS (
    SELECT series_id, open_time, row_number() OVER (PARTITION BY series_id ORDER BY open_time) - 1 AS pos
    FROM clean
), w AS (
    SELECT series_id, (pos - 63) // 16 AS window_id, open_time AS window_end FROM p
    WHERE pos >= 63 AND (pos - 63) % 16 = 0
)
SELECT w.series_id, w.window_id, w.window_end,
       max(l.label) FILTER (WHERE l.horizon = 1) AS label_h1,
       max(l.label) FILTER (WHERE l.horizon = 15) AS label_h15
FROM w LEFT JOIN direction_labels l ON l.series_id = w.series_id AND l.open_time = w.window_end
GROUP BY w.series_id, w.window_id, w.window_end
