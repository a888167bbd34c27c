-- Shared prelude: samples with their full series key (__name__ first) (DuckDB).
WITH keyed AS (
  SELECT *, array_to_string(list_transform(
              list_sort(list_concat([{'key': '__name__', 'value': metric}], map_entries(labels))),
              lambda e: e.key || '=' || e.value), ',') AS series_key,
            array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',') AS label_key
  FROM series_samples
)
