-- theme_returns: reference statement in DuckDB SQL over the raw tables.
WITH prices AS (
SELECT code, trade_date, open, high, low, close, volume, batch_id FROM price_bars
WHERE code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY batch_id DESC, open DESC, high DESC, low DESC,
                           close DESC, volume DESC NULLS LAST) = 1
), themes AS (
WITH l AS (
  SELECT code, regexp_replace(group_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS theme, batch_id, ordinal FROM memberships
  WHERE kind = 'theme' AND code IS NOT NULL AND code IN (SELECT code FROM listings WHERE source = 'exchange' AND code IS NOT NULL)
)
SELECT code, theme, min(batch_id) AS first_seen_batch FROM l GROUP BY code, theme
), ends AS (
  SELECT code, CAST(date_trunc('month', trade_date) AS DATE) AS month, arg_max(close, trade_date) AS price
  FROM prices GROUP BY ALL
)
SELECT theme, e.month, count(*) AS companies, avg(e.price / b.price - 1) AS mean_return
FROM ends e JOIN ends b ON b.code = e.code AND b.month = e.month - INTERVAL 1 MONTH AND b.price > 0
JOIN themes ON themes.code = e.code
GROUP BY theme, e.month
