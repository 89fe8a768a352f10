-- Runs of missing bars between consecutive clean bars of each series.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, open_time ORDER BY received_at DESC, candle_id DESC) AS rn
    FROM candles
), clean AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND isfinite(open) AND open > 0 AND isfinite(high) AND high > 0 AND isfinite(low) AND low > 0
      AND isfinite(close) AND close > 0 AND high >= low
      AND epoch_us(open_time) % (CAST(interval_s AS BIGINT) * 1000000) = 0
), pairs AS (
    SELECT series_id, interval_s, open_time,
           lag(open_time) OVER (PARTITION BY series_id ORDER BY open_time) AS prev_time
    FROM clean
)
SELECT series_id, prev_time + to_seconds(interval_s) AS gap_start, open_time AS gap_end,
       CAST((epoch(open_time) - epoch(prev_time)) // interval_s - 1 AS BIGINT) AS missing_bars
FROM pairs
WHERE prev_time IS NOT NULL AND epoch(open_time) - epoch(prev_time) > interval_s
