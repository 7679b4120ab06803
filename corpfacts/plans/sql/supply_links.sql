-- supply_links: reference statement in DuckDB SQL over the raw tables.
WITH d AS (
  SELECT code, kind, name, arg_min(coalesce(detail, chr(0)), position) AS detail
  FROM {product_details} WHERE name IS NOT NULL GROUP BY ALL
)
SELECT b.code AS buyer_code, s.code AS supplier_code, b.name AS item,
       nullif(b.detail, chr(0)) AS material_detail, nullif(s.detail, chr(0)) AS product_detail
FROM d b JOIN d s ON s.name = b.name AND s.code <> b.code AND b.kind = 'material' AND s.kind = 'product'
