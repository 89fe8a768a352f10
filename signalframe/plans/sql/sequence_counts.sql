-- Training rows and 16-row samples of every series present in the delivered candles.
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
), n AS (SELECT series_id, count(*) AS n_rows FROM labelled GROUP BY series_id)
SELECT s.series_id, CAST(coalesce(n.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(greatest(coalesce(n.n_rows, 0) - 16, 0) AS BIGINT) AS n_samples
FROM (SELECT DISTINCT series_id FROM candles) s LEFT JOIN n USING (series_id)
