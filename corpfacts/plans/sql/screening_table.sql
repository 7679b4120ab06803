-- screening_table: reference statement in DuckDB SQL over the raw tables.
WITH lt AS (
WITH s AS (SELECT * FROM (
WITH h AS (SELECT * FROM (
WITH r AS (
  SELECT code, frequency, trim(period) AS period_label, item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS value, loaded_at, batch_id, ordinal
  FROM metric_rows WHERE source = 'indicator' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL
)
SELECT code, frequency, period_label, (CASE WHEN regexp_full_match(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}년(0[1-9]|1[0-2])월') THEN make_date(CAST(substr(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(regexp_extract(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '년([0-9]+)월', 1) AS INTEGER), 1) WHEN regexp_full_match(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '[0-9]{2}년(0[1-9]|1[0-2])월') THEN make_date(2000 + CAST(substr(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), 1, 2) AS INTEGER), CAST(regexp_extract(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '년([0-9]+)월', 1) AS INTEGER), 1) END) AS period, item, value, loaded_at FROM r
QUALIFY row_number() OVER (PARTITION BY code, frequency, period_label, item ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
) WHERE period IS NOT NULL),
fm AS (
  SELECT code, TRY_CAST(regexp_extract(fiscal_month, '([0-9]+)', 1) AS INTEGER) AS fiscal_month FROM listings
  WHERE source = 'corp_list' AND code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
), two AS (
  SELECT code, period FROM (
    SELECT code, period, row_number() OVER (PARTITION BY code ORDER BY period DESC) AS rk
    FROM (SELECT DISTINCT code, period FROM h WHERE frequency = '연간')
  ) WHERE rk <= 2
), partial AS (
  SELECT two.code, two.period FROM two JOIN fm ON fm.code = two.code
  WHERE fm.fiscal_month IS NULL OR month(two.period) <> fm.fiscal_month
), kept AS (
  SELECT h.* FROM h
  WHERE NOT (coalesce(h.frequency = '연간', false) AND EXISTS (SELECT 1 FROM partial x WHERE x.code = h.code AND x.period = h.period))
), ren AS (
  SELECT code, frequency, period, loaded_at, period_label,
         CASE item WHEN '시가' THEN '시가배당률' WHEN '주당' THEN '주당배당금'
                   WHEN '주당순이익(EPS,개별)' THEN 'EPS (개별)' WHEN '주당순이익(EPS,연결지배)' THEN 'EPS (연결지배)'
                   WHEN '주당순자산(지분법)' THEN 'BPS (지분법)' ELSE item END AS item, value
  FROM kept
), one AS (
  SELECT * FROM ren
  QUALIFY row_number() OVER (PARTITION BY code, frequency, period, item ORDER BY loaded_at DESC, period_label DESC) = 1
)
SELECT code, frequency, period, item,
       CASE WHEN contains(item, 'ROE') OR contains(item, '률') THEN value / 100 ELSE value END AS value
FROM one
) WHERE code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)),
tm AS (
  SELECT code, item || CASE frequency WHEN '연환산' THEN '_10Q' ELSE '_10Y' END AS measure, CASE WHEN count(value) >= 3 THEN
         (CAST(sum(CAST(value AS DECIMAL(38,10))) - max(CAST(value AS DECIMAL(38,10))) - min(CAST(value AS DECIMAL(38,10))) AS DOUBLE)) / (count(value) - 2) END AS value
  FROM s WHERE item IN ('PER', 'PBR', 'ROE', '순이익률', '영업이익률', 'EPS (개별)', 'EPS (연결지배)', 'BPS (지분법)') AND frequency IN ('연환산', '연간') GROUP BY code, frequency, item
), lp AS (
  SELECT code, frequency, max(period) AS period FROM s WHERE frequency IN ('연환산', '연간', '분기') GROUP BY code, frequency
), lt AS (
  SELECT s.code, s.item || CASE s.frequency WHEN '연환산' THEN '_최근연환산' WHEN '연간' THEN '_최근Y' ELSE '_최근Q' END AS measure,
         s.value
  FROM s JOIN lp ON lp.code = s.code AND lp.frequency = s.frequency AND lp.period = s.period
  WHERE s.item IN ('PER', 'PBR', 'ROE', '순이익률', '영업이익률', 'EPS (개별)', 'EPS (연결지배)', 'BPS (지분법)')
), fy AS (
  SELECT code, item, snapshot_id, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS num FROM indicator_snapshots
  WHERE kind = 'five_year' AND code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
), fy1 AS (
  SELECT code, item, num FROM fy WHERE num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, item ORDER BY snapshot_id DESC, num DESC) = 1
)
SELECT code, measure, value FROM tm
UNION ALL SELECT code, measure, value FROM lt
UNION ALL SELECT code, item, CASE WHEN contains(item, 'ROE') OR contains(item, '률') THEN num / 100 ELSE num END
          FROM fy1 WHERE num IS NOT NULL
),
el AS (
WITH s AS (
WITH r AS (
  SELECT code, trim(basis) AS basis_raw, frequency, (CASE WHEN regexp_full_match(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) AS period, coalesce(regexp_matches(trim(period), '\((E|P)\)$'), false) AS is_estimate,
         item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS num, batch_id, ordinal, loaded_at
  FROM metric_rows WHERE source = 'earnings' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL
), newest AS (
  SELECT * FROM r
  QUALIFY rank() OVER (PARTITION BY code, basis_raw, frequency, period ORDER BY loaded_at DESC, batch_id DESC) = 1
), one AS (
  SELECT * FROM newest
  QUALIFY row_number() OVER (PARTITION BY code, basis_raw, frequency, period, item ORDER BY ordinal) = 1
)
SELECT code, (CASE WHEN basis_raw LIKE '%연결%' THEN '연결' WHEN basis_raw LIKE '%별도%' OR basis_raw LIKE '%개별%' THEN '별도' END) AS basis, basis_raw, frequency, period, is_estimate, item,
       CASE WHEN (contains(item, 'ROE') OR contains(item, '률') OR contains(item, '율') OR contains(item, '배당성향')) THEN num / 100 ELSE num END AS value,
       loaded_at
FROM one WHERE code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
),
p AS (
WITH s AS (
WITH r AS (
  SELECT code, trim(basis) AS basis_raw, frequency, (CASE WHEN regexp_full_match(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) AS period, coalesce(regexp_matches(trim(period), '\((E|P)\)$'), false) AS is_estimate,
         item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS num, batch_id, ordinal, loaded_at
  FROM metric_rows WHERE source = 'earnings' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL
), newest AS (
  SELECT * FROM r
  QUALIFY rank() OVER (PARTITION BY code, basis_raw, frequency, period ORDER BY loaded_at DESC, batch_id DESC) = 1
), one AS (
  SELECT * FROM newest
  QUALIFY row_number() OVER (PARTITION BY code, basis_raw, frequency, period, item ORDER BY ordinal) = 1
)
SELECT code, (CASE WHEN basis_raw LIKE '%연결%' THEN '연결' WHEN basis_raw LIKE '%별도%' OR basis_raw LIKE '%개별%' THEN '별도' END) AS basis, basis_raw, frequency, period, is_estimate, item,
       CASE WHEN (contains(item, 'ROE') OR contains(item, '률') OR contains(item, '율') OR contains(item, '배당성향')) THEN num / 100 ELSE num END AS value,
       loaded_at
FROM one WHERE code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
)
SELECT code, basis FROM s WHERE basis IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY period DESC NULLS LAST, (frequency = '연간') DESC,
                           (basis = '연결') DESC) = 1
),
b AS (
  SELECT s.code, s.frequency, s.period, s.is_estimate, split_part(s.item, '(', 1) AS item, s.item AS full_item, s.value,
         s.loaded_at, s.basis_raw
  FROM s JOIN p ON p.code = s.code AND p.basis = s.basis
  WHERE s.frequency IN ('연간', '분기')
), k AS (
  SELECT * FROM b WHERE item NOT IN ('부채비율', '당좌비율', '유보율', '시가배당률', '배당성향')
    AND NOT (frequency = '분기' AND item = '주당배당금')
), pr AS (
  SELECT code, frequency, is_estimate, period,
         row_number() OVER (PARTITION BY code, frequency, is_estimate ORDER BY period DESC) AS rk
  FROM (SELECT DISTINCT code, frequency, is_estimate, period FROM k WHERE period IS NOT NULL)
), blk AS (
  SELECT k.*, CASE
      WHEN k.frequency = '연간' AND NOT k.is_estimate AND rk = 1 THEN '_Y'
      WHEN k.frequency = '연간' AND NOT k.is_estimate AND rk = 2 THEN '_LY'
      WHEN k.frequency = '연간' AND k.is_estimate AND rk = 1 THEN '_Y (E)'
      WHEN k.frequency = '분기' AND NOT k.is_estimate AND rk = 1 THEN '_Q'
      WHEN k.frequency = '분기' AND NOT k.is_estimate AND rk = 2 THEN '_LQ'
      WHEN k.frequency = '분기' AND k.is_estimate AND rk = 1 THEN '_Q (E)' END AS block
  FROM k JOIN pr USING (code, frequency, is_estimate, period)
  QUALIFY dense_rank() OVER (PARTITION BY code, frequency, is_estimate, period
                             ORDER BY loaded_at DESC, basis_raw) = 1
)
SELECT code, block, item, max(period) AS period, arg_min(value, full_item) AS value
FROM blk
WHERE block IS NOT NULL
  AND (code, frequency) IN (SELECT code, frequency FROM k WHERE NOT is_estimate)
GROUP BY code, block, item
),
rl AS (
WITH s AS (
WITH h AS (
WITH r AS (
  SELECT code, trim(basis) AS basis_raw, frequency, (CASE WHEN regexp_full_match(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) AS period, trim(string_split(replace(item, '계산에 참여한 계정 펼치기', ''), chr(160))[-1], ' ') AS item,
         (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS value, loaded_at, batch_id, ordinal
  FROM metric_rows WHERE source = 'ratio' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) IS NOT NULL
)
SELECT code, basis_raw, frequency, period, item, value, loaded_at FROM r
QUALIFY row_number() OVER (PARTITION BY code, basis_raw, frequency, period, item ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
),
p AS (
WITH s AS (
WITH r AS (
  SELECT code, trim(basis) AS basis_raw, frequency, (CASE WHEN regexp_full_match(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) AS period, coalesce(regexp_matches(trim(period), '\((E|P)\)$'), false) AS is_estimate,
         item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS num, batch_id, ordinal, loaded_at
  FROM metric_rows WHERE source = 'earnings' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL
), newest AS (
  SELECT * FROM r
  QUALIFY rank() OVER (PARTITION BY code, basis_raw, frequency, period ORDER BY loaded_at DESC, batch_id DESC) = 1
), one AS (
  SELECT * FROM newest
  QUALIFY row_number() OVER (PARTITION BY code, basis_raw, frequency, period, item ORDER BY ordinal) = 1
)
SELECT code, (CASE WHEN basis_raw LIKE '%연결%' THEN '연결' WHEN basis_raw LIKE '%별도%' OR basis_raw LIKE '%개별%' THEN '별도' END) AS basis, basis_raw, frequency, period, is_estimate, item,
       CASE WHEN (contains(item, 'ROE') OR contains(item, '률') OR contains(item, '율') OR contains(item, '배당성향')) THEN num / 100 ELSE num END AS value,
       loaded_at
FROM one WHERE code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
)
SELECT code, basis FROM s WHERE basis IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY period DESC NULLS LAST, (frequency = '연간') DESC,
                           (basis = '연결') DESC) = 1
),
b AS (
  SELECT h.code, (CASE WHEN h.basis_raw LIKE '%연결%' THEN '연결' WHEN h.basis_raw LIKE '%별도%' OR h.basis_raw LIKE '%개별%' THEN '별도' END) AS basis, h.frequency, h.period, h.item, h.value FROM h
  WHERE h.code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL) AND h.value <> 0
), k AS (SELECT b.* FROM b JOIN p ON p.code = b.code AND p.basis = b.basis),
m AS (
  SELECT code, basis, frequency,
         CASE WHEN suffix(item, '(-1Y)') THEN period - INTERVAL 12 MONTH ELSE period END AS period,
         CASE WHEN suffix(item, '(-1Y)') THEN left(item, length(item) - 5) ELSE item END AS item, value
  FROM k
), a AS (SELECT code, basis, frequency, CAST(period AS DATE) AS period, item, avg(value) AS value FROM m GROUP BY ALL)
SELECT code, basis, frequency, period, item,
       CASE WHEN (contains(item, 'RO') OR contains(item, '률') OR contains(item, '율')) AND NOT contains(item, '연율화') THEN value / 100 ELSE value END AS value
FROM a
),
pr AS (
  SELECT code, basis, frequency, period,
         row_number() OVER (PARTITION BY code, basis, frequency ORDER BY period DESC) AS rk
  FROM (SELECT DISTINCT code, basis, frequency, period FROM s)
), j AS (
  SELECT s.*, CASE WHEN s.frequency = '분기' AND rk = 1 THEN '분기'
                   WHEN s.frequency = '분기' AND rk = 5 THEN '전년분기'
                   WHEN s.frequency = '연간' AND rk = 1 THEN '분기누적'
                   WHEN s.frequency = '연간' AND rk = 2 THEN '연간' END AS slot
  FROM s JOIN pr USING (code, basis, frequency, period)
)
SELECT code, basis, item, slot, period, value FROM j WHERE slot IS NOT NULL
),
du AS (
WITH n AS (
  SELECT code, item, value FROM indicator_snapshots WHERE kind = 'recent'
  QUALIFY row_number() OVER (PARTITION BY code, item ORDER BY snapshot_id DESC, value DESC) = 1
), d AS (
  SELECT code, regexp_extract(value, '^\s*([^=]+)=\(([^)]*)\)\*\(([^)]*)\)\*\(([^)]*)\)\s*$', ['roe', 'ros', 'sa', 'ae']) AS f
  FROM n WHERE item = 'DuPont ROE' AND regexp_matches(value, '^\s*([^=]+)=\(([^)]*)\)\*\(([^)]*)\)\*\(([^)]*)\)\s*$')
), all_rows AS (
  SELECT code, item || '_r' AS item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS value FROM n WHERE item <> 'DuPont ROE'
  UNION ALL SELECT code, 'ROE_r', (CASE WHEN regexp_full_match(replace(replace(f.roe, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(f.roe, ',', ''), '%', '') AS DOUBLE) END) / 100 FROM d
  UNION ALL SELECT code, 'ROS_r', (CASE WHEN regexp_full_match(replace(replace(f.ros, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(f.ros, ',', ''), '%', '') AS DOUBLE) END) FROM d
  UNION ALL SELECT code, 'S/A_r', (CASE WHEN regexp_full_match(replace(replace(f.sa, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(f.sa, ',', ''), '%', '') AS DOUBLE) END) FROM d
  UNION ALL SELECT code, 'A/E_r', (CASE WHEN regexp_full_match(replace(replace(f.ae, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(f.ae, ',', ''), '%', '') AS DOUBLE) END) FROM d
)
SELECT code, item, value FROM all_rows WHERE value IS NOT NULL
),
pf AS (
WITH m AS (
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
),
c AS (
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
),
n AS (
WITH n AS (
  SELECT * FROM company_texts WHERE kind = 'narrative'
  QUALIFY row_number() OVER (PARTITION BY code, section ORDER BY loaded_at DESC, as_of DESC, body DESC) = 1
)
SELECT code, section, (CASE WHEN regexp_full_match(regexp_replace(trim(as_of), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(as_of), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(as_of), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) AS as_of, trim(regexp_replace(regexp_replace(replace(body, chr(160), ' '), '[\r\n\t]', '', 'g'), ' {2,}', ' ', 'g'), ' ') AS body FROM n
),
sec AS (
  SELECT code,
         max(CASE WHEN section = '사업개요' THEN body END) AS business_overview,
         max(CASE WHEN section = '주요제품' THEN body END) AS main_products,
         max(CASE WHEN section = '원재료' THEN body END) AS raw_materials,
         max(CASE WHEN section = '실적코멘트' THEN body END) AS earnings_comment
  FROM n WHERE section IN ('사업개요', '주요제품', '원재료', '실적코멘트') GROUP BY code
), full_sec AS (
  SELECT * FROM sec WHERE business_overview IS NOT NULL AND main_products IS NOT NULL
                      AND raw_materials IS NOT NULL AND earnings_comment IS NOT NULL
)
SELECT m.code, m.name, m.market, m.industry, c.level1_name, c.level2_name, c.level3_name,
       c.level4_name, c.level5_name, CASE WHEN c.level = 5 THEN c.industry_note END AS industry_note,
       f.business_overview, f.main_products, f.raw_materials, f.earnings_comment
FROM m JOIN c ON c.code = m.code LEFT JOIN full_sec f ON f.code = m.code
),
rows AS (
  SELECT code, measure, value, 'a' AS block FROM lt
  UNION ALL SELECT code, item || block, value, 'b' FROM el
  UNION ALL SELECT code, item || ' _' || slot, value, 'c' FROM rl
  UNION ALL SELECT code, item, value, 'd' FROM du
), complete AS (SELECT code FROM rows GROUP BY code HAVING count(DISTINCT block) = 4)
SELECT r.code, pf.name, pf.industry, r.measure, r.value
FROM rows r JOIN complete USING (code) JOIN pf ON pf.code = r.code
