-- One-minute rollups per series (DuckDB); needs the series_keyed prelude.
SELECT series_key, (ts_ms // 60000) * 60000 AS minute_ms, count(*) AS n_samples,
       count(*) FILTER (WHERE (lower(CAST(value AS VARCHAR)) = 'nan')) AS n_nan,
       min(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS min_value,
       max(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS max_value,
       avg(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS avg_value,
       arg_max(value, (ts_ms, CASE WHEN (lower(CAST(value AS VARCHAR)) = 'nan') THEN 1 ELSE 0 END, CASE WHEN (lower(CAST(value AS VARCHAR)) = 'nan') THEN 0 ELSE value END)) AS last_value
FROM keyed GROUP BY series_key, ts_ms // 60000
