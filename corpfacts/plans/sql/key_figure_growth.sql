-- key_figure_growth: reference statement in DuckDB SQL over the raw tables.
WITH k AS (
WITH h AS (
WITH r AS (
  SELECT code, statement, (CASE WHEN basis LIKE '%연결%' THEN '연결' WHEN basis LIKE '%별도%' OR basis LIKE '%개별%' THEN '별도' END) AS basis, frequency, (CASE WHEN regexp_full_match(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) AS period,
         trim(string_split(replace(item, '계산에 참여한 계정 펼치기', ''), chr(160))[-1], ' ') AS item, item_order, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS value, batch_id, ordinal, loaded_at
  FROM statement_rows WHERE (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL 
)
SELECT code, statement, basis, frequency, period, item, item_order, value, batch_id, loaded_at
FROM r WHERE code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY code, statement, basis, frequency, period, item, item_order
                           ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
)
SELECT code, basis, frequency, period,
  avg(CASE WHEN statement = '손익계산서' AND item = '매출액' THEN value END) AS revenue,
  avg(CASE WHEN statement = '손익계산서' AND item = '영업이익' THEN value END) AS operating_income,
  avg(CASE WHEN statement = '손익계산서' AND item = '당기순이익' THEN value END) AS net_income,
  avg(CASE WHEN statement = '재무상태표' AND item = '자산' THEN value END) AS total_assets,
  avg(CASE WHEN statement = '재무상태표' AND item = '부채' THEN value END) AS total_liabilities,
  avg(CASE WHEN statement = '재무상태표' AND item = '자본' THEN value END) AS total_equity
FROM h
WHERE (statement = '손익계산서' AND item IN ('매출액', '영업이익', '당기순이익'))
   OR (statement = '재무상태표' AND item IN ('자산', '부채', '자본'))
GROUP BY code, basis, frequency, period
)
SELECT k.code, k.basis, k.frequency, k.period,
       CASE WHEN p.revenue <> 0 THEN (k.revenue - p.revenue) / abs(p.revenue) END AS revenue_growth,
       CASE WHEN p.operating_income <> 0 THEN (k.operating_income - p.operating_income) / abs(p.operating_income) END
         AS operating_income_growth,
       CASE WHEN p.net_income <> 0 THEN (k.net_income - p.net_income) / abs(p.net_income) END AS net_income_growth
FROM k LEFT JOIN k AS p
  ON p.code = k.code AND p.basis IS NOT DISTINCT FROM k.basis AND p.frequency = k.frequency
 AND CAST(p.period + INTERVAL 12 MONTH AS DATE) = k.period
