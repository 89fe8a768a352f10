-- Autocorrelation at lags 1-10 over each event type's sliding windows of 64 events (stride 16).
WITH e AS (
    SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND value IS NOT NULL
), p AS (
    SELECT event_type, ts, value,
           row_number() OVER (PARTITION BY event_type ORDER BY ts, event_id, value) - 1 AS pos
    FROM e
), w AS (
    SELECT event_type, (pos - 63) // 16 AS window_id, ts AS window_end FROM p
    WHERE pos >= 63 AND (pos - 63) % 16 = 0
), m AS (
    SELECT w.event_type, w.window_id, p.pos - 16 * w.window_id AS t, p.value
    FROM w JOIN p ON p.event_type IS NOT DISTINCT FROM w.event_type
        AND p.pos BETWEEN 16 * w.window_id AND 16 * w.window_id + 63
), d AS (
    SELECT event_type, window_id, t,
           value - avg(value) OVER (PARTITION BY event_type, window_id) AS d
    FROM m
), flags AS (
    SELECT event_type, window_id, bool_and(isfinite(value)) AND min(value) < max(value) AS ok
    FROM m GROUP BY event_type, window_id
), s AS (
    SELECT a.event_type, a.window_id, b.t - a.t AS k, sum(a.d * b.d) AS s
    FROM d a JOIN d b ON b.event_type IS NOT DISTINCT FROM a.event_type AND b.window_id = a.window_id
        AND b.t BETWEEN a.t AND a.t + 10
    GROUP BY a.event_type, a.window_id, b.t - a.t
)
SELECT w.event_type, w.window_id, w.window_end,
       CASE WHEN bool_and(f.ok) THEN max(s.s) FILTER (WHERE s.k = 1) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_1,
       CASE WHEN bool_and(f.ok) THEN max(s.s) FILTER (WHERE s.k = 2) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_2,
       CASE WHEN bool_and(f.ok) THEN max(s.s) FILTER (WHERE s.k = 3) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_3,
       CASE WHEN bool_and(f.ok) THEN max(s.s) FILTER (WHERE s.k = 4) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_4,
       CASE WHEN bool_and(f.ok) THEN max(s.s) FILTER (WHERE s.k = 5) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_5,
       CASE WHEN bool_and(f.ok) THEN max(s.s) FILTER (WHERE s.k = 6) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_6,
       CASE WHEN bool_and(f.ok) THEN max(s.s) FILTER (WHERE s.k = 7) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_7,
       CASE WHEN bool_and(f.ok) THEN max(s.s) FILTER (WHERE s.k = 8) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_8,
       CASE WHEN bool_and(f.ok) THEN max(s.s) FILTER (WHERE s.k = 9) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_9,
       CASE WHEN bool_and(f.ok) THEN max(s.s) FILTER (WHERE s.k = 10) / max(s.s) FILTER (WHERE s.k = 0) END AS ACF_lag_10
FROM w
JOIN flags f ON f.event_type IS NOT DISTINCT FROM w.event_type AND f.window_id = w.window_id
LEFT JOIN s ON s.event_type IS NOT DISTINCT FROM w.event_type AND s.window_id = w.window_id
GROUP BY w.event_type, w.window_id, w.window_end
