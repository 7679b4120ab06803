-- value_quality: reference statement in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT 'statement' AS source, code, value, period, basis, item, loaded_at FROM statement_rows
  UNION ALL SELECT source, code, value, period, basis, item, loaded_at FROM metric_rows
),
c AS (
  SELECT source, code,
         coalesce(regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?'), false) AS parsed,
         coalesce(trim(value) IN ('-', '', 'N/A', '(-)'), false) AS marker, value IS NULL AS is_null
  FROM f
)
SELECT source, code, count(*) AS "rows", count(*) FILTER (WHERE parsed) AS parsed,
       count(*) FILTER (WHERE marker AND NOT parsed) AS marker, count(*) FILTER (WHERE is_null) AS nulls,
       count(*) FILTER (WHERE NOT parsed AND NOT marker AND NOT is_null) AS other
FROM c GROUP BY source, code
