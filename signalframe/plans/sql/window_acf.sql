-- Autocorrelation at lags 1-10 of every ready-made window, from unnested samples and a lag self-join.
WITH ok AS (
    SELECT window_id FROM raw_windows
    WHERE signal IS NOT NULL AND len(signal) > 10
      AND NOT list_bool_or(list_transform(signal, lambda v: v IS NULL OR NOT isfinite(v)))
      AND list_min(signal) < list_max(signal)
), pts AS (
    SELECT window_id, unnest(signal) AS v, generate_subscripts(signal, 1) AS t
    FROM raw_windows WHERE window_id IN (SELECT window_id FROM ok)
), d AS (
    SELECT window_id, t, v - avg(v) OVER (PARTITION BY window_id) AS d FROM pts
), s AS (
    SELECT a.window_id, b.t - a.t AS k, sum(a.d * b.d) AS s
    FROM d a JOIN d b ON b.window_id = a.window_id AND b.t BETWEEN a.t AND a.t + 10
    GROUP BY a.window_id, b.t - a.t
)
SELECT r.window_id,
       CASE WHEN r.window_id IN (SELECT window_id FROM ok) THEN max(s.s) FILTER (WHERE s.k = 1) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_1,
       CASE WHEN r.window_id IN (SELECT window_id FROM ok) THEN max(s.s) FILTER (WHERE s.k = 2) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_2,
       CASE WHEN r.window_id IN (SELECT window_id FROM ok) THEN max(s.s) FILTER (WHERE s.k = 3) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_3,
       CASE WHEN r.window_id IN (SELECT window_id FROM ok) THEN max(s.s) FILTER (WHERE s.k = 4) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_4,
       CASE WHEN r.window_id IN (SELECT window_id FROM ok) THEN max(s.s) FILTER (WHERE s.k = 5) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_5,
       CASE WHEN r.window_id IN (SELECT window_id FROM ok) THEN max(s.s) FILTER (WHERE s.k = 6) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_6,
       CASE WHEN r.window_id IN (SELECT window_id FROM ok) THEN max(s.s) FILTER (WHERE s.k = 7) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_7,
       CASE WHEN r.window_id IN (SELECT window_id FROM ok) THEN max(s.s) FILTER (WHERE s.k = 8) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_8,
       CASE WHEN r.window_id IN (SELECT window_id FROM ok) THEN max(s.s) FILTER (WHERE s.k = 9) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_9,
       CASE WHEN r.window_id IN (SELECT window_id FROM ok) THEN max(s.s) FILTER (WHERE s.k = 10) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_10
FROM raw_windows r LEFT JOIN s ON s.window_id = r.window_id
GROUP BY r.window_id
