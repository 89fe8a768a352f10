-- Autocorrelation at lags 1-10 of log returns over 64-return windows (stride 16) of clean candles.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, open_time ORDER BY received_at DESC, candle_id DESC) AS rn
    FROM candles
), clean AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND isfinite(open) AND open > 0 AND isfinite(high) AND high > 0 AND isfinite(low) AND low > 0
      AND isfinite(close) AND close > 0 AND high >= low
      AND epoch_us(open_time) % (CAST(interval_s AS BIGINT) * 1000000) = 0
), bars AS (
    SELECT series_id, open_time, close,
           lag(close) OVER (PARTITION BY series_id ORDER BY open_time) AS prev_close,
           row_number() OVER (PARTITION BY series_id ORDER BY open_time) - 2 AS rpos
    FROM clean
), r AS (
    SELECT series_id, open_time, rpos, ln(close / prev_close) AS v FROM bars WHERE rpos >= 0
), w AS (
    SELECT series_id, (rpos - 63) // 16 AS window_id, open_time AS window_end FROM r
    WHERE rpos >= 63 AND (rpos - 63) % 16 = 0
), m AS (
    SELECT w.series_id, w.window_id, r.rpos - 16 * w.window_id AS t, r.v
    FROM w JOIN r ON r.series_id = w.series_id AND r.rpos BETWEEN 16 * w.window_id AND 16 * w.window_id + 63
), d AS (
    SELECT series_id, window_id, t, v - avg(v) OVER (PARTITION BY series_id, window_id) AS d FROM m
), flags AS (
    SELECT series_id, window_id, min(v) < max(v) AS ok FROM m GROUP BY series_id, window_id
), s AS (
    SELECT a.series_id, a.window_id, b.t - a.t AS k, sum(a.d * b.d) AS s
    FROM d a JOIN d b ON b.series_id = a.series_id AND b.window_id = a.window_id AND b.t BETWEEN a.t AND a.t + 10
    GROUP BY a.series_id, a.window_id, b.t - a.t
)
SELECT w.series_id, w.window_id, w.window_end,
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
JOIN flags f ON f.series_id = w.series_id AND f.window_id = w.window_id
LEFT JOIN s ON s.series_id = w.series_id AND s.window_id = w.window_id
GROUP BY w.series_id, w.window_id, w.window_end
