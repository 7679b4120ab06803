-- investor_flows: reference statement in DuckDB SQL over the raw tables.
WITH f AS (
  SELECT regexp_extract(file_name, '^A(.{6})', 1) AS code, (CASE WHEN regexp_full_match(trim(trade_date), '[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}|[0-9]{8}') THEN CAST(try_strptime(regexp_replace(trim(trade_date), '[-/.]', '', 'g'), '%Y%m%d') AS DATE) END) AS trade_date, file_name, line_no,
         (CASE WHEN regexp_full_match(replace(close, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(close, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS close, (CASE WHEN regexp_full_match(replace(change, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(change, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS change, (CASE WHEN regexp_full_match(replace(volume, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(volume, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS volume, (CASE WHEN regexp_full_match(replace(inst_buy, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(inst_buy, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS inst_buy, (CASE WHEN regexp_full_match(replace(inst_sell, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(inst_sell, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS inst_sell, (CASE WHEN regexp_full_match(replace(inst_net, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(inst_net, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS inst_net, (CASE WHEN regexp_full_match(replace(foreign_buy, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(foreign_buy, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS foreign_buy, (CASE WHEN regexp_full_match(replace(foreign_sell, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(foreign_sell, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS foreign_sell, (CASE WHEN regexp_full_match(replace(foreign_net, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(replace(foreign_net, ',', '') AS DECIMAL(38,10))) AS BIGINT) END) AS foreign_net
  FROM market_files WHERE kind = 'flows' AND close IS NOT NULL AND trim(close) NOT IN ('', '-')
)
SELECT code, trade_date, close, change, volume, inst_buy, inst_sell, inst_net, foreign_buy, foreign_sell, foreign_net FROM f
QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY file_name, line_no) = 1
