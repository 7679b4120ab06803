-- missing_trade_days: reference statement in DuckDB SQL over the raw tables.
WITH cal AS (SELECT DISTINCT day FROM reference_lists WHERE list_name = 'calendar' AND day IS NOT NULL),
d AS (SELECT day FROM cal WHERE day > (SELECT min(day) FROM cal))
SELECT day AS trade_date FROM d
WHERE day NOT IN (SELECT day FROM reference_lists WHERE list_name = 'holidays' AND day IS NOT NULL)
  AND day NOT IN (SELECT CAST(try_strptime(trim(trade_date), '%Y%m%d') AS DATE) FROM market_files
                  WHERE kind = 'valuation' AND try_strptime(trim(trade_date), '%Y%m%d') IS NOT NULL)
ORDER BY trade_date DESC
