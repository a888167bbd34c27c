-- Gaps over 300 s between consecutive sample times of sensor series (DuckDB); needs the prelude.
-- (continues the prelude's WITH list)
, t AS (SELECT DISTINCT label_key AS series_key, ts_ms FROM keyed WHERE metric = 'sensor_stats'),
     p AS (SELECT series_key, ts_ms AS gap_start_ms, lead(ts_ms) OVER (PARTITION BY series_key ORDER BY ts_ms) AS gap_end_ms FROM t)
SELECT series_key, gap_start_ms, gap_end_ms, (gap_end_ms - gap_start_ms) / 1000.0 AS gap_s
FROM p WHERE gap_end_ms - gap_start_ms > 300000
