-- One current registry row per sensor (DuckDB), for checking registry_current.
WITH n AS (
  SELECT lower(trim(sensor_id, E' \t\n\r')) AS sensor_id, lower(trim(machine_id, E' \t\n\r')) AS machine_id,
         upper(trim(sensor_type, E' \t\n\r')) AS sensor_type, registered_at
  FROM sensor_registry
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id
                               ORDER BY registered_at DESC NULLS LAST, machine_id DESC, sensor_type DESC) AS rn,
         count(*) OVER (PARTITION BY sensor_id) AS n_rows,
         count(DISTINCT machine_id) OVER (PARTITION BY sensor_id) AS n_machines
  FROM n
)
SELECT sensor_id, machine_id, sensor_type, registered_at, n_rows, n_machines FROM ranked WHERE rn = 1
