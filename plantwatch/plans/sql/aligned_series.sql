-- Series aligned to a 60 s grid with a 300 s lookback (DuckDB); needs the prelude.
, pts AS (
  SELECT label_key AS series_key, any_value(labels['machineId']) AS machine_id,
         any_value(labels['metricType']) AS metric_type, ts_ms,
         CASE WHEN bool_or((lower(CAST(value AS VARCHAR)) = 'nan')) THEN 'NaN'::DOUBLE ELSE max(value) END AS value
  FROM keyed WHERE metric = 'sensor_stats' GROUP BY label_key, ts_ms
), spans AS (
  SELECT *, least(coalesce(lead(ts_ms) OVER (PARTITION BY series_key ORDER BY ts_ms), ts_ms + 300000),
                  ts_ms + 300000) AS end_ms
  FROM pts
),
aligned AS (
SELECT series_key, machine_id, metric_type, t_ms, value
FROM (SELECT *, unnest(generate_series(CAST(ceil(ts_ms / 60000.0) * 60000 AS BIGINT),
                                        CAST(floor((end_ms - 1) / 60000.0) * 60000 AS BIGINT), 60000)) AS t_ms
      FROM spans)
)
