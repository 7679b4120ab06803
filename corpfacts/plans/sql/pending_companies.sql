-- pending_companies: reference statement in DuckDB SQL over the raw tables.
WITH u AS (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL),
w AS (SELECT unnest(['statement', 'ratio', 'investment', 'highlight', 'earnings', 'cost', 'indicator', 'sales_mix', 'market_share', 'export', 'description', 'summary', 'narrative']) AS source, code FROM u),
l AS (
  SELECT DISTINCT 'statement' AS source, code FROM statement_rows
  UNION SELECT DISTINCT source, code FROM metric_rows
  UNION SELECT DISTINCT kind, code FROM company_texts
)
SELECT source, code FROM w WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.source = w.source AND l.code = w.code)
