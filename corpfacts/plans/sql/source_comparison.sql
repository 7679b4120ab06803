-- source_comparison: reference statement in DuckDB SQL over the raw tables.
WITH v AS (
  SELECT 's' AS source, code, basis, frequency, period, item, value FROM {statement_history} WHERE statement = '손익계산서'
  UNION ALL SELECT 'h', code, basis, frequency, period, item, value FROM {highlights} WHERE NOT is_estimate
  UNION ALL SELECT 'e', code, basis, frequency, period, item, value FROM {earnings_series} WHERE NOT is_estimate
), m AS (
  SELECT source, code, basis, frequency, period, item, avg(value) AS value FROM v
  WHERE item IN ('매출액', '영업이익', '당기순이익') AND basis IS NOT NULL AND period IS NOT NULL GROUP BY ALL
)
SELECT code, basis, frequency, period, item, max(value) FILTER (source = 's') AS statement_value,
       max(value) FILTER (source = 'h') AS highlight_value, max(value) FILTER (source = 'e') AS earnings_value,
       CASE WHEN max(abs(value)) = 0 THEN 0 ELSE (max(value) - min(value)) / max(abs(value)) END AS spread
FROM m GROUP BY ALL HAVING count(*) >= 2
