-- market_share: reference statement in DuckDB SQL over the raw tables.
WITH v AS (
  SELECT code, item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS num, loaded_at, batch_id, ordinal FROM metric_rows
  WHERE source = 'market_share' AND item <> '전체' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL
)
SELECT code, item AS product, num / 100 AS share FROM v
QUALIFY row_number() OVER (PARTITION BY code, item ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
