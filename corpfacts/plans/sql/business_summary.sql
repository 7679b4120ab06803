-- business_summary: reference statement in DuckDB SQL over the raw tables.
WITH s AS (
  SELECT * FROM company_texts WHERE kind = 'summary'
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC, as_of DESC, title DESC,
                             body DESC, exchange_sector DESC, fics_sector DESC) = 1
), x AS (
  SELECT *, trim(regexp_replace(exchange_sector, '^(코스피|코스닥) ', '')) AS ex FROM s
)
SELECT code,
       CAST(try_strptime(regexp_extract(as_of, '([0-9]{4}\.[0-9]{2}\.[0-9]{2})', 1), '%Y.%m.%d') AS DATE) AS as_of,
       trim(regexp_replace(regexp_replace(replace(title, chr(160), ' '), '[\r\n\t]', '', 'g'), ' {2,}', ' ', 'g'), ' ') AS title, trim(regexp_replace(regexp_replace(replace(body, chr(160), ' '), '[\r\n\t]', '', 'g'), ' {2,}', ' ', 'g'), ' ') AS body,
       CASE WHEN ex IS NULL OR ex = '' THEN fics_sector ELSE ex END AS sector
FROM x
