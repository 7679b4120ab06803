-- item_labels: reference statement in DuckDB SQL over the raw tables.
WITH l AS (
  SELECT DISTINCT source, item AS raw FROM (
  SELECT 'statement' AS source, code, value, period, basis, item, loaded_at FROM statement_rows
  UNION ALL SELECT source, code, value, period, basis, item, loaded_at FROM metric_rows
)
  WHERE source IN ('statement', 'ratio', 'investment', 'highlight', 'earnings') AND item IS NOT NULL
)
SELECT source, raw, trim(replace(replace(replace(string_split(replace(raw, '계산에 참여한 계정 펼치기', ''), chr(160))[-1], '(원)', ''), '(배)', ''), '(%)', ''), ' ') AS clean FROM l
