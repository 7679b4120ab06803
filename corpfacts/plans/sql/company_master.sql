-- company_master: reference statement in DuckDB SQL over the raw tables.
WITH lm AS (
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
),
base AS (
  SELECT * FROM lm WHERE market <> '코넥스'
    AND code NOT IN (SELECT code FROM reference_lists WHERE list_name = 'exclusions' AND code IS NOT NULL)
),
grp AS (SELECT code, min(industry) AS industry_group FROM (
SELECT DISTINCT code, regexp_replace(group_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS industry FROM memberships
WHERE kind = 'industry' AND code IS NOT NULL AND code IN (SELECT code FROM listings WHERE source = 'exchange' AND code IS NOT NULL)
) GROUP BY code),
th AS (
WITH l AS (
  SELECT code, regexp_replace(group_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS theme, batch_id, ordinal FROM memberships
  WHERE kind = 'theme' AND code IS NOT NULL AND code IN (SELECT code FROM listings WHERE source = 'exchange' AND code IS NOT NULL)
),
p AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY code, theme ORDER BY batch_id, ordinal) = 1)
SELECT code, string_agg(theme, ', ' ORDER BY batch_id, ordinal) AS themes,
       CAST(count(*) AS INTEGER) AS theme_count
FROM p GROUP BY code
),
ds AS (
SELECT code, trim(regexp_replace(regexp_replace(replace(regexp_replace(replace(body, chr(160), ' '), '[\r\n\t]', '', 'g'), '동사는', ''), ', *', ', ', 'g'), ' {2,}', ' ', 'g'), ' ') AS description, loaded_at
FROM company_texts WHERE kind = 'description'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC, body DESC) = 1
),
rg AS (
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
),
sm AS (
WITH s AS (
  SELECT * FROM company_texts WHERE kind = 'summary'
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC, as_of DESC, title DESC,
                             body DESC, exchange_sector DESC, fics_sector DESC) = 1
), x AS (
  SELECT *, trim(regexp_replace(exchange_sector, '^(코스피|코스닥) ', '')) AS ex FROM s
)
SELECT code,
       CAST(try_strptime(regexp_extract(as_of, '([0-9]{4}\.[0-9]{2}\.[0-9]{2})', 1), '%Y.%m.%d') AS DATE) AS as_of,
       trim(regexp_replace(regexp_replace(replace(title, chr(160), ' '), '[\r\n\t]', '', 'g'), ' {2,}', ' ', 'g'), ' ') AS title, trim(regexp_replace(regexp_replace(replace(body, chr(160), ' '), '[\r\n\t]', '', 'g'), ' {2,}', ' ', 'g'), ' ') AS body,
       CASE WHEN ex IS NULL OR ex = '' THEN fics_sector ELSE ex END AS sector
FROM x
),
ov AS (
  SELECT code, field, arg_max(new_value, ordinal) AS v FROM reference_lists
  WHERE list_name = 'overrides' AND code IS NOT NULL AND field IS NOT NULL GROUP BY code, field
)
SELECT b.code, b.company_key,
       coalesce((SELECT v FROM ov WHERE ov.code = b.code AND field = 'name'), b.name) AS name,
       b.market,
       coalesce((SELECT v FROM ov WHERE ov.code = b.code AND field = 'industry'),
                CASE WHEN trim(b.industry) <> '' THEN b.industry END, grp.industry_group) AS industry,
       grp.industry_group, th.themes, ds.description,
       coalesce(TRY_CAST(regexp_extract((SELECT v FROM ov WHERE ov.code = b.code AND field = 'fiscal_month'), '([0-9]+)', 1) AS INTEGER), b.fiscal_month) AS fiscal_month,
       rg.corp_code, rg.industry_code AS registry_industry_code, sm.sector AS summary_sector,
       b.listed_on, b.region
FROM base b
LEFT JOIN grp ON grp.code = b.code
LEFT JOIN th ON th.code = b.code
LEFT JOIN ds ON ds.code = b.code
LEFT JOIN rg ON rg.code = b.code
LEFT JOIN sm ON sm.code = b.code
