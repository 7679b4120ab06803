-- source_coverage: reference statement in DuckDB SQL over the raw tables.
WITH u AS (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL),
w AS (SELECT code, unnest(['statement', 'ratio', 'investment', 'highlight', 'earnings', 'cost', 'indicator', 'sales_mix', 'market_share', 'export']) AS source FROM u),
f AS (
  SELECT 'statement' AS source, code, value, period, basis, item, loaded_at FROM statement_rows
  UNION ALL SELECT source, code, value, period, basis, item, loaded_at FROM metric_rows
),
c AS (SELECT code, source, count(*) AS "rows", max(loaded_at) AS last_loaded_at FROM f GROUP BY code, source)
SELECT w.code, w.source, coalesce(c."rows", 0) AS "rows", c.last_loaded_at
FROM w LEFT JOIN c ON c.code = w.code AND c.source = w.source
