-- industry_classes: reference statement in DuckDB SQL over the raw tables.
SELECT code, industry_code, level, level1_name, level2_name, level3_name, level4_name, level5_name
FROM (
WITH rg AS (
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
sized AS (SELECT code, industry_code, CAST(length(industry_code) AS INTEGER) AS level FROM rg
          WHERE length(industry_code) IN (3, 4, 5)),
t AS (
  SELECT 3 AS level, level3_code AS tc, trim(split_part(level1_name, '(', 1)) AS n1, trim(split_part(level2_name, '(', 1)) AS n2, trim(split_part(level3_name, '(', 1)) AS n3,
         NULL AS n4, NULL AS n5, NULL AS note FROM industry_tree
  UNION ALL
  SELECT 4, level4_code, trim(split_part(level1_name, '(', 1)), trim(split_part(level2_name, '(', 1)), trim(split_part(level3_name, '(', 1)), trim(split_part(level4_name, '(', 1)), NULL, NULL FROM industry_tree
  UNION ALL
  SELECT 5, level5_code, trim(split_part(level1_name, '(', 1)), trim(split_part(level2_name, '(', 1)), trim(split_part(level3_name, '(', 1)), trim(split_part(level4_name, '(', 1)), trim(split_part(level5_name, '(', 1)), note FROM industry_tree
), tt AS (
  SELECT level, tc, min(n1) n1, min(n2) n2, min(n3) n3, min(n4) n4, min(n5) n5, min(note) note
  FROM t GROUP BY level, tc
)
SELECT s.code, s.industry_code, s.level, tt.n1 AS level1_name, tt.n2 AS level2_name,
       tt.n3 AS level3_name, tt.n4 AS level4_name, tt.n5 AS level5_name, tt.note AS industry_note
FROM sized s LEFT JOIN tt ON tt.level = s.level AND tt.tc = s.industry_code
)
