-- sector_labels: reference statement in DuckDB SQL over the raw tables.
WITH s AS (
  SELECT *, (CASE WHEN code IS NULL THEN NULL WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END) AS pcode FROM listings
  WHERE source = 'sector_feed' AND fiscal_month IS NOT NULL AND trim(fiscal_month) <> ''
)
SELECT pcode AS code, industry, TRY_CAST(regexp_extract(fiscal_month, '([0-9]+)', 1) AS INTEGER) AS fiscal_month
FROM s WHERE pcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pcode ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
