-- value_backtest: reference statement in DuckDB SQL over the raw tables.
WITH e AS (
  SELECT code, CAST(date_trunc('month', trade_date) AS DATE) AS month, max(trade_date) AS trade_date,
         arg_max(close, trade_date) AS close
  FROM {price_history} GROUP BY ALL
), v AS (
  SELECT e.*, k.eps FROM e JOIN {valuation_as_known} k ON k.code = e.code AND k.trade_date = e.trade_date
  WHERE e.close > 0
  QUALIFY row_number() OVER (PARTITION BY e.code, e.month ORDER BY k.basis = '연결' DESC) = 1
), g AS (
  SELECT *, CAST(floor(5 * (row_number() OVER (PARTITION BY month ORDER BY eps / close DESC, code) - 1)
                       / count(*) OVER (PARTITION BY month)) + 1 AS INTEGER) AS "group"
  FROM v
)
SELECT g.month, "group", count(*) AS companies, avg(n.close / g.close - 1) AS mean_return
FROM g JOIN e n ON n.code = g.code AND n.month = g.month + INTERVAL 1 MONTH
GROUP BY ALL
