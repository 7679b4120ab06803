-- ratio_latest: reference statement in DuckDB SQL over the raw tables.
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
