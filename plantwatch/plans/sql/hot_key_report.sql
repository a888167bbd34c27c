-- Ten keys with the most records and their share (DuckDB).
WITH c AS (SELECT key, count(*) AS n_records FROM sensor_records WHERE key IS NOT NULL GROUP BY key),
     t AS (SELECT count(*) AS total FROM sensor_records)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, decode(key)) AS INTEGER) AS rank, decode(key) AS key_text,
       n_records, n_records / total AS share
FROM c, t ORDER BY n_records DESC, decode(key) LIMIT 10
