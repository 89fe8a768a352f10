-- Direction labels recomputed from clean closes horizon bars apart, compared with the vendor's.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, open_time ORDER BY received_at DESC, candle_id DESC) AS rn
    FROM candles
), clean AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND isfinite(open) AND open > 0 AND isfinite(high) AND high > 0 AND isfinite(low) AND low > 0
      AND isfinite(close) AND close > 0 AND high >= low
      AND epoch_us(open_time) % (CAST(interval_s AS BIGINT) * 1000000) = 0
), j AS (
    SELECT l.series_id, l.open_time, l.horizon, l.label AS vendor_label,
           CASE WHEN c0.close IS NOT NULL AND c1.close IS NOT NULL
                THEN CASE WHEN c1.close > c0.close THEN 1 ELSE 0 END END AS computed_label
    FROM direction_labels l
    LEFT JOIN clean c0 ON c0.series_id = l.series_id AND c0.open_time = l.open_time
    LEFT JOIN clean c1 ON c1.series_id = l.series_id
        AND c1.open_time = l.open_time + to_seconds(l.horizon * c0.interval_s)
)
SELECT series_id, open_time, horizon, vendor_label, CAST(computed_label AS INTEGER) AS computed_label,
       vendor_label = computed_label AS agrees
FROM j
