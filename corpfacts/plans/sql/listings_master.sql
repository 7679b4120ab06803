-- listings_master: reference statement in DuckDB SQL over the raw tables.
WITH ex AS (
  SELECT * FROM listings
  WHERE source = 'exchange' AND code IS NOT NULL AND market IN ('KOSPI', 'KOSDAQ', '코넥스')
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
), cl AS (
  SELECT * FROM listings
  WHERE source = 'corp_list' AND code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
)
SELECT e.code, e.market || e.code AS company_key, regexp_replace(e.name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS name, e.market,
       (CASE WHEN e.industry_code IS NULL THEN NULL WHEN length(e.industry_code) >= 6 THEN e.industry_code ELSE lpad(e.industry_code, 6, '0') END) AS industry_code, e.industry,
       trim(regexp_replace(regexp_replace(regexp_replace(replace(c.products, chr(160), ' '), '[\r\n\t]', '', 'g'), ', *', ', ', 'g'), ' {2,}', ' ', 'g'), ' ') AS products,
       (CASE WHEN regexp_full_match(trim(c.listed_on), '[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}|[0-9]{8}') THEN CAST(try_strptime(regexp_replace(trim(c.listed_on), '[-/.]', '', 'g'), '%Y%m%d') AS DATE) END) AS listed_on,
       TRY_CAST(regexp_extract(c.fiscal_month, '([0-9]+)', 1) AS INTEGER) AS fiscal_month, c.region,
       TRY_CAST(replace(e.shares, ',', '') AS BIGINT) AS shares,
       CASE WHEN trim(e.par_value) = '무액면' THEN NULL
            ELSE TRY_CAST(replace(e.par_value, ',', '') AS BIGINT) END AS par_value
FROM ex e JOIN cl c ON e.code = c.code
