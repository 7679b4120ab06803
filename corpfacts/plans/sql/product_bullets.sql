-- product_bullets: reference statement in DuckDB SQL over the raw tables.
WITH n AS (
  SELECT * FROM company_texts WHERE kind = 'narrative'
  QUALIFY row_number() OVER (PARTITION BY code, section ORDER BY loaded_at DESC, as_of DESC, body DESC) = 1
),
s AS (
  SELECT code, CASE section WHEN '주요제품' THEN 'product' ELSE 'material' END AS kind,
         string_split(body, '▷') AS pieces
  FROM n WHERE section IN ('주요제품', '원재료')
), p AS (
  SELECT code, kind, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS idx FROM s
), k AS (SELECT * FROM p WHERE length(piece) >= 2)
SELECT code, kind,
       CAST(row_number() OVER (PARTITION BY code, kind ORDER BY idx) - 1 AS INTEGER) AS position,
       regexp_replace(piece, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS bullet
FROM k
