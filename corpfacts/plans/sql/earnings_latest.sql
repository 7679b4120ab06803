-- earnings_latest: reference statement in DuckDB SQL over the raw tables.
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
