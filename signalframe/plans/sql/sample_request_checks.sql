-- Every sample request checked against its series length (within its split when given).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, open_time ORDER BY received_at DESC, candle_id DESC) AS rn
    FROM candles
), clean AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND isfinite(open) AND open > 0 AND isfinite(high) AND high > 0 AND isfinite(low) AND low > 0
      AND isfinite(close) AND close > 0 AND high >= low
      AND epoch_us(open_time) % (CAST(interval_s AS BIGINT) * 1000000) = 0
), whole AS (
    SELECT series_id, NULL::VARCHAR AS split, count(*) AS n FROM clean GROUP BY series_id
), per_split AS (
    SELECT c.series_id, s.split, count(*) AS n FROM clean c
    JOIN split_ranges s ON c.open_time >= s.start_time AND c.open_time < s.end_time
    GROUP BY c.series_id, s.split
), counts AS (SELECT * FROM whole UNION ALL SELECT * FROM per_split)
SELECT q.request_id, q.series_id, q.split, q.idx, q.seq_length,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows,
       CAST(greatest(coalesce(c.n, 0) - q.seq_length, 0) AS BIGINT) AS n_samples,
       q.idx >= 0 AND q.idx < coalesce(c.n, 0) - q.seq_length AS valid,
       min(q.request_id) OVER (PARTITION BY q.series_id, q.split, q.idx, q.seq_length) AS first_request
FROM sample_requests q
LEFT JOIN counts c ON c.series_id = q.series_id AND c.split IS NOT DISTINCT FROM q.split
