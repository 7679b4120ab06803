-- industry_representatives: reference statement in DuckDB SQL over the raw tables.
WITH l AS (
  SELECT regexp_replace(group_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS industry, code, batch_id, ordinal FROM memberships
  WHERE kind = 'industry' AND code IS NOT NULL
)
SELECT industry, code FROM l WHERE industry <> '기타'
QUALIFY row_number() OVER (PARTITION BY industry ORDER BY batch_id, ordinal) = 1
