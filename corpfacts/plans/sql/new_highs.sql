-- new_highs: reference statement in DuckDB SQL over the raw tables.
SELECT DISTINCT code, (CASE WHEN regexp_full_match(trim(trade_date), '[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}|[0-9]{8}') THEN CAST(try_strptime(regexp_replace(trim(trade_date), '[-/.]', '', 'g'), '%Y%m%d') AS DATE) END) AS high_date,
       TRY_CAST(replace(regexp_extract(high_price, '([0-9][0-9,]*)', 1), ',', '') AS BIGINT) AS high_price
FROM market_files WHERE kind = 'new_high' AND code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
