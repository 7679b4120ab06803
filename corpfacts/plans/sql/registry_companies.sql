-- registry_companies: reference statement in DuckDB SQL over the raw tables.
WITH r AS (
  SELECT * FROM listings WHERE source = 'registry'
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
)
SELECT code, corp_code, regexp_replace(name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS name,
       CASE corp_cls WHEN 'Y' THEN 'KOSPI' WHEN 'K' THEN 'KOSDAQ' WHEN 'N' THEN '코넥스' END AS market,
       industry_code,
       CAST(CASE WHEN length(industry_code) IN (3, 4, 5) THEN length(industry_code) END AS INTEGER) AS industry_level,
       TRY_CAST(regexp_extract(fiscal_month, '([0-9]+)', 1) AS INTEGER) AS fiscal_month
FROM r
WHERE code IS NOT NULL AND status = '000' AND corp_cls IN ('Y', 'K', 'N')
