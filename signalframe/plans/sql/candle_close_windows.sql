-- Complete 64-close windows (stride 16) of every clean candle series.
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
    SELECT series_id, open_time, close, row_number() OVER (PARTITION BY series_id ORDER BY open_time) - 1 AS pos
    FROM clean
), w AS (
    SELECT series_id, (pos - 63) // 16 AS window_id FROM p WHERE pos >= 63 AND (pos - 63) % 16 = 0
)
SELECT w.series_id, w.window_id, 16 * w.window_id AS start_pos, 16 * w.window_id + 63 AS end_pos,
       min(p.open_time) AS window_start, max(p.open_time) AS window_end,
       list(p.close ORDER BY p.pos) AS signal
FROM w JOIN p ON p.series_id = w.series_id AND p.pos BETWEEN 16 * w.window_id AND 16 * w.window_id + 63
GROUP BY w.series_id, w.window_id
