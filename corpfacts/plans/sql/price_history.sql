-- price_history: reference statement in DuckDB SQL over the raw tables.
SELECT code, trade_date, open, high, low, close, volume, batch_id FROM price_bars
WHERE code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY batch_id DESC, open DESC, high DESC, low DESC,
                           close DESC, volume DESC NULLS LAST) = 1
