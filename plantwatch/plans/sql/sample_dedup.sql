-- One sample per series and time, NaN winning, else the largest (DuckDB); needs the prelude.
SELECT series_key, any_value(metric) AS metric, ts_ms,
       CASE WHEN bool_or((lower(CAST(value AS VARCHAR)) = 'nan')) THEN 'NaN'::DOUBLE ELSE max(value) END AS value,
       count(*) AS n_copies
FROM keyed GROUP BY series_key, ts_ms
