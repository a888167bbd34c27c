-- Dashboard trend per metric type, machine and step (DuckDB); follows the aligned_series CTEs.
SELECT metric_type, machine_id, t_ms, avg(value) AS avg_value, count(*) AS n_series
FROM aligned GROUP BY metric_type, machine_id, t_ms
