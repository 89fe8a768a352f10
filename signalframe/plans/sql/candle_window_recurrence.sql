-- Recurrence rate, determinism and laminarity of closes in every 64-bar candle window (stride 16).
-- A recurrent cell lies on a diagonal (vertical) line of length >= 2 exactly when the cell before or
-- after it along its diagonal (column) also recurs.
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
    SELECT series_id, close, row_number() OVER (PARTITION BY series_id ORDER BY open_time) - 1 AS pos
    FROM clean
), w AS (
    SELECT series_id, (pos - 63) // 16 AS window_id FROM p WHERE pos >= 63 AND (pos - 63) % 16 = 0
), x AS (
    SELECT w.series_id, w.window_id, p.pos - 16 * w.window_id AS t, p.close AS v
    FROM w JOIN p ON p.series_id = w.series_id AND p.pos BETWEEN 16 * w.window_id AND 16 * w.window_id + 63
), stats AS (
    SELECT series_id, window_id, 0.1 * stddev_pop(v) AS r, min(v) < max(v) AS varies
    FROM x GROUP BY series_id, window_id
), vec AS (
    SELECT a.series_id, a.window_id, a.t AS i, a.v AS v0, b.v AS v1
    FROM x a JOIN x b ON b.series_id = a.series_id AND b.window_id = a.window_id AND b.t = a.t + 1
), rec AS (
    SELECT a.series_id, a.window_id, a.i, b.i AS j
    FROM vec a
    JOIN vec b ON b.series_id = a.series_id AND b.window_id = a.window_id
    JOIN stats s ON s.series_id = a.series_id AND s.window_id = a.window_id
    WHERE s.varies AND (a.v0 - b.v0) * (a.v0 - b.v0) + (a.v1 - b.v1) * (a.v1 - b.v1) < s.r * s.r
), flagged AS (
    SELECT r.series_id, r.window_id, r.i, r.j,
           dm.i IS NOT NULL OR dp.i IS NOT NULL AS in_diagonal,
           vm.i IS NOT NULL OR vp.i IS NOT NULL AS in_vertical
    FROM rec r
    LEFT JOIN rec dm ON dm.series_id = r.series_id AND dm.window_id = r.window_id AND dm.i = r.i - 1 AND dm.j = r.j - 1
    LEFT JOIN rec dp ON dp.series_id = r.series_id AND dp.window_id = r.window_id AND dp.i = r.i + 1 AND dp.j = r.j + 1
    LEFT JOIN rec vm ON vm.series_id = r.series_id AND vm.window_id = r.window_id AND vm.i = r.i - 1 AND vm.j = r.j
    LEFT JOIN rec vp ON vp.series_id = r.series_id AND vp.window_id = r.window_id AND vp.i = r.i + 1 AND vp.j = r.j
)
SELECT s.series_id, s.window_id,
       CAST(count(f.i) AS DOUBLE) / (63.0 * 63.0) AS RecurrenceRate,
       CAST(count(f.i) FILTER (WHERE f.i <> f.j AND f.in_diagonal) AS DOUBLE)
           / nullif(count(f.i) FILTER (WHERE f.i <> f.j), 0) AS Determinism,
       CAST(count(f.i) FILTER (WHERE f.in_vertical) AS DOUBLE) / nullif(count(f.i), 0) AS Laminarity
FROM stats s LEFT JOIN flagged f ON f.series_id = s.series_id AND f.window_id = s.window_id
GROUP BY s.series_id, s.window_id
