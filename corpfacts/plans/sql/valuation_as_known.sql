-- valuation_as_known: reference statement in DuckDB SQL over the raw tables.
WITH r AS (
  SELECT code, CASE WHEN contains(basis, '연결') THEN '연결' ELSE '별도' END AS basis,
         make_date(CAST(period[1:4] AS INTEGER), CAST(period[6:7] AS INTEGER), 1) AS period,
         suffix(period, '(E)') AS forecast, loaded_at, batch_id, ordinal, CAST(replace(value, ',', '') AS DOUBLE) AS eps
  FROM earnings_crawls
  WHERE frequency = '연간' AND item = 'EPS(원)' AND regexp_full_match(replace(value, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
), k AS (
  SELECT r.*, p.trade_date, p.close FROM {price_history} p JOIN r ON r.code = p.code AND r.loaded_at < p.trade_date
  QUALIFY row_number() OVER (PARTITION BY r.code, r.basis, r.period, p.trade_date
                             ORDER BY loaded_at DESC, r.batch_id DESC, ordinal) = 1
), d AS (
  SELECT code, basis, trade_date, any_value(close) AS close, max(period) FILTER (NOT forecast) AS fiscal_period,
         arg_max(eps, period) FILTER (NOT forecast) AS eps, max(period) FILTER (forecast) AS forecast_period,
         arg_max(eps, period) FILTER (forecast) AS forecast_eps
  FROM k GROUP BY ALL
), f AS (
  SELECT *, CASE WHEN forecast_period > fiscal_period THEN forecast_eps END AS forward_eps
  FROM d WHERE fiscal_period IS NOT NULL
)
SELECT code, basis, trade_date, close, fiscal_period, eps, forward_eps, close / nullif(eps, 0) AS per,
       close / nullif(forward_eps, 0) AS forward_per
FROM f
