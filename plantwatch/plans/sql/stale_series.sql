-- Sensor series silent for more than 300 s before the export's end (DuckDB); needs the prelude.
, s AS (SELECT * FROM keyed WHERE metric = 'sensor_stats'),
     e AS (SELECT max(ts_ms) AS end_ms FROM s),
     l AS (SELECT label_key AS series_key, any_value(labels['machineId']) AS machine_id,
                  any_value(labels['metricType']) AS metric_type, max(ts_ms) AS last_ts_ms FROM s GROUP BY label_key)
SELECT series_key, machine_id, metric_type, last_ts_ms, (end_ms - last_ts_ms) / 1000.0 AS staleness_s
FROM l, e WHERE last_ts_ms < end_ms - 300000
