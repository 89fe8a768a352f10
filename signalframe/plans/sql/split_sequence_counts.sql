-- 16-row sequence counts per series and split.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, open_time ORDER BY received_at DESC, candle_id DESC) AS rn
    FROM candles
), clean AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND isfinite(open) AND open > 0 AND isfinite(high) AND high > 0 AND isfinite(low) AND low > 0
      AND isfinite(close) AND close > 0 AND high >= low
      AND epoch_us(open_time) % (CAST(interval_s AS BIGINT) * 1000000) = 0
), labelled AS (
    SELECT c.series_id, c.open_time FROM clean c
    JOIN direction_labels l ON l.series_id = c.series_id AND l.open_time = c.open_time
    WHERE l.horizon = 1 AND l.label IS NOT NULL AND c.volume IS NOT NULL
), r AS (
    SELECT l.series_id, l.open_time, s.split,
           row_number() OVER (PARTITION BY l.series_id, s.split ORDER BY l.open_time) - 1 AS pos
    FROM labelled l JOIN split_ranges s ON l.open_time >= s.start_time AND l.open_time < s.end_time
)
SELECT series_id, split, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(greatest(count(*) - 16, 0) AS BIGINT) AS n_samples,
       CASE WHEN count(*) > 16 THEN max(open_time) FILTER (WHERE pos = 15) END AS first_end_time
FROM r GROUP BY series_id, split
