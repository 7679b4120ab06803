-- basis_labels: reference statement in DuckDB SQL over the raw tables.
WITH l AS (SELECT DISTINCT basis AS label FROM (
  SELECT 'statement' AS source, code, value, period, basis, item, loaded_at FROM statement_rows
  UNION ALL SELECT source, code, value, period, basis, item, loaded_at FROM metric_rows
) WHERE basis IS NOT NULL)
SELECT label, (CASE WHEN label LIKE '%연결%' THEN '연결' WHEN label LIKE '%별도%' OR label LIKE '%개별%' THEN '별도' END) AS basis,
       CASE WHEN contains(label, 'GAAP') THEN 'GAAP' WHEN contains(label, 'IFRS') THEN 'IFRS' END AS standard
FROM l
