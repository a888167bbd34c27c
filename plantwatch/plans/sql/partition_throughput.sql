-- Records, bytes and distinct keys per topic partition and minute (DuckDB).
SELECT "partition", time_bucket(INTERVAL 1 MINUTE, "timestamp") AS minute, count(*) AS n_records,
       coalesce(sum(octet_length(value)), 0) AS n_bytes, count(DISTINCT key) AS n_keys
FROM sensor_records GROUP BY "partition", time_bucket(INTERVAL 1 MINUTE, "timestamp")
