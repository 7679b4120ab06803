-- earnings_surprises: reference statement in DuckDB SQL over the raw tables.
WITH r AS (
  SELECT code, CASE WHEN contains(basis, '연결') THEN '연결' ELSE '별도' END AS basis, frequency,
         make_date(CAST(period[1:4] AS INTEGER), CAST(period[6:7] AS INTEGER), 1) AS period, item,
         suffix(period, '(E)') AS forecast, loaded_at, batch_id, ordinal,
         CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE)
         / CASE WHEN regexp_matches(item, 'ROE|률|율|배당성향') THEN 100 ELSE 1 END AS num
  FROM earnings_crawls
  WHERE regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?')
), a AS (
  SELECT * FROM r WHERE NOT forecast
  QUALIFY row_number() OVER (PARTITION BY code, basis, frequency, period, item
                             ORDER BY loaded_at, batch_id, ordinal) = 1
)
SELECT a.code, a.basis, a.frequency, a.period, a.item, f.num AS forecast, a.num AS actual,
       CASE WHEN f.num <> 0 THEN (a.num - f.num) / abs(f.num) END AS surprise,
       f.loaded_at AS forecast_loaded_at, a.loaded_at AS actual_loaded_at
FROM a JOIN r f ON f.forecast AND (f.code, f.basis, f.frequency, f.period, f.item) = (a.code, a.basis, a.frequency, a.period, a.item)
 AND (f.loaded_at < a.loaded_at OR (f.loaded_at = a.loaded_at AND f.batch_id < a.batch_id))
QUALIFY row_number() OVER (PARTITION BY a.code, a.basis, a.frequency, a.period, a.item
                           ORDER BY f.loaded_at DESC, f.batch_id DESC, f.ordinal) = 1
