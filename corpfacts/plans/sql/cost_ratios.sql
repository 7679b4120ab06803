-- cost_ratios: reference statement in DuckDB SQL over the raw tables.
WITH r AS (
  SELECT code, (CASE WHEN basis LIKE '%연결%' THEN '연결' WHEN basis LIKE '%별도%' OR basis LIKE '%개별%' THEN '별도' END) AS basis, (CASE WHEN regexp_full_match(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) AS period, item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS num,
         loaded_at, batch_id, ordinal
  FROM metric_rows WHERE source = 'cost' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL
), n AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY code, basis, period, item ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
), p AS (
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
)
SELECT n.code, n.basis, n.period,
       max(CASE WHEN item = '매출원가율' THEN num / 100 END) AS cost_of_sales_ratio,
       max(CASE WHEN item = '판관비율' THEN num / 100 END) AS sga_ratio
FROM n JOIN p ON p.code = n.code AND p.basis = n.basis
WHERE item IN ('매출원가율', '판관비율')
GROUP BY n.code, n.basis, n.period
