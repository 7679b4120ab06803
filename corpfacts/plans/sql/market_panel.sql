-- market_panel: reference statement in DuckDB SQL over the raw tables.
WITH prices AS (
SELECT code, trade_date, open, high, low, close, volume, batch_id FROM price_bars
WHERE code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY batch_id DESC, open DESC, high DESC, low DESC,
                           close DESC, volume DESC NULLS LAST) = 1
), flows AS (
WITH f AS (
  SELECT regexp_extract(file_name, '^A(.{6})', 1) AS code, (CASE WHEN regexp_full_match(trim(trade_date), '[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}|[0-9]{8}') THEN CAST(try_strptime(regexp_replace(trim(trade_date), '[-/.]', '', 'g'), '%Y%m%d') AS DATE) END) AS trade_date, file_name, line_no,
         (CASE WHEN regexp_full_match(replace(close, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(close, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS close, (CASE WHEN regexp_full_match(replace(change, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(change, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS change, (CASE WHEN regexp_full_match(replace(volume, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(volume, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS volume, (CASE WHEN regexp_full_match(replace(inst_buy, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(inst_buy, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS inst_buy, (CASE WHEN regexp_full_match(replace(inst_sell, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(inst_sell, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS inst_sell, (CASE WHEN regexp_full_match(replace(inst_net, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(inst_net, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS inst_net, (CASE WHEN regexp_full_match(replace(foreign_buy, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(foreign_buy, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS foreign_buy, (CASE WHEN regexp_full_match(replace(foreign_sell, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(foreign_sell, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS foreign_sell, (CASE WHEN regexp_full_match(replace(foreign_net, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(foreign_net, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS foreign_net
  FROM market_files WHERE kind = 'flows' AND close IS NOT NULL AND trim(close) NOT IN ('', '-')
)
SELECT code, trade_date, close, change, volume, inst_buy, inst_sell, inst_net, foreign_buy, foreign_sell, foreign_net FROM f
QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY file_name, line_no) = 1
), valuations AS (
WITH v AS (
  SELECT CASE WHEN regexp_full_match(trim(trade_date), '[0-9]{8}') THEN CAST(try_strptime(trim(trade_date), '%Y%m%d') AS DATE) END AS trade_date,
         code, name, file_name, line_no,
         (CASE WHEN close IS NULL OR trim(close) IN ('', '-') THEN 0 ELSE (CASE WHEN regexp_full_match(replace(close, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(close, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) END) AS close, (CASE WHEN eps IS NULL OR trim(eps) IN ('', '-') THEN 0 ELSE (CASE WHEN regexp_full_match(replace(eps, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(eps, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) END) AS eps, (CASE WHEN per IS NULL OR trim(per) IN ('', '-') THEN 0.0 WHEN regexp_full_match(replace(per, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(per, ',', '') AS DOUBLE) END) AS per,
         (CASE WHEN bps IS NULL OR trim(bps) IN ('', '-') THEN 0 ELSE (CASE WHEN regexp_full_match(replace(bps, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(bps, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) END) AS bps, (CASE WHEN pbr IS NULL OR trim(pbr) IN ('', '-') THEN 0.0 WHEN regexp_full_match(replace(pbr, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(pbr, ',', '') AS DOUBLE) END) AS pbr, (CASE WHEN dividend IS NULL OR trim(dividend) IN ('', '-') THEN 0 ELSE (CASE WHEN regexp_full_match(replace(dividend, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(dividend, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) END) AS dividend,
         (CASE WHEN dividend_yield IS NULL OR trim(dividend_yield) IN ('', '-') THEN 0.0 WHEN regexp_full_match(replace(dividend_yield, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(dividend_yield, ',', '') AS DOUBLE) END) / 100 AS dividend_yield
  FROM market_files WHERE kind = 'valuation' AND code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
)
SELECT trade_date, code, name, close, eps, per, bps, pbr, dividend, dividend_yield FROM v
QUALIFY row_number() OVER (PARTITION BY trade_date, code ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT code, trade_date, p.close, p.volume, f.inst_net, f.foreign_net, v.per, v.pbr, v.dividend_yield
FROM prices p FULL JOIN flows f USING (code, trade_date) FULL JOIN valuations v USING (code, trade_date)
WHERE trade_date BETWEEN DATE '2024-03-01' AND DATE '2024-09-30'
  AND code IN (SELECT code FROM reference_lists WHERE list_name = 'universe')
