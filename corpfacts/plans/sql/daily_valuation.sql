-- daily_valuation: reference statement in DuckDB SQL over the raw tables.
WITH v AS (
  SELECT CASE WHEN regexp_full_match(trim(trade_date), '[0-9]{8}') THEN CAST(try_strptime(trim(trade_date), '%Y%m%d') AS DATE) END AS trade_date,
         code, name, file_name, line_no,
         (CASE WHEN close IS NULL OR trim(close) IN ('', '-') THEN 0 ELSE (CASE WHEN regexp_full_match(replace(close, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(close, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) END) AS close, (CASE WHEN eps IS NULL OR trim(eps) IN ('', '-') THEN 0 ELSE (CASE WHEN regexp_full_match(replace(eps, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(eps, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) END) AS eps, (CASE WHEN per IS NULL OR trim(per) IN ('', '-') THEN 0.0 WHEN regexp_full_match(replace(per, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(per, ',', '') AS DOUBLE) END) AS per,
         (CASE WHEN bps IS NULL OR trim(bps) IN ('', '-') THEN 0 ELSE (CASE WHEN regexp_full_match(replace(bps, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(bps, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) END) AS bps, (CASE WHEN pbr IS NULL OR trim(pbr) IN ('', '-') THEN 0.0 WHEN regexp_full_match(replace(pbr, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(pbr, ',', '') AS DOUBLE) END) AS pbr, (CASE WHEN dividend IS NULL OR trim(dividend) IN ('', '-') THEN 0 ELSE (CASE WHEN regexp_full_match(replace(dividend, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(dividend, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) END) AS dividend,
         (CASE WHEN dividend_yield IS NULL OR trim(dividend_yield) IN ('', '-') THEN 0.0 WHEN regexp_full_match(replace(dividend_yield, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(dividend_yield, ',', '') AS DOUBLE) END) / 100 AS dividend_yield
  FROM market_files WHERE kind = 'valuation' AND code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
)
SELECT trade_date, code, name, close, eps, per, bps, pbr, dividend, dividend_yield FROM v
QUALIFY row_number() OVER (PARTITION BY trade_date, code, name ORDER BY file_name DESC, line_no DESC) = 1
