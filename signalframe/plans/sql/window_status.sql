-- Status, length and nested element count of every ready-made window.
SELECT window_id, symbol, lower(trim(source)) AS source, window_end,
       CAST(len(signal) AS INTEGER) AS n,
       CASE
           WHEN signal IS NULL THEN 'missing'
           WHEN len(signal) = 0 THEN 'empty'
           WHEN list_bool_or(list_transform(signal, lambda v: v IS NULL OR NOT isfinite(v))) THEN 'non_finite'
           WHEN list_min(signal) = list_max(signal) THEN 'constant'
           ELSE 'ok'
       END AS status,
       CAST(CASE WHEN signal_2d IS NOT NULL THEN len(flatten(signal_2d)) END AS INTEGER) AS nested_n
FROM raw_windows
