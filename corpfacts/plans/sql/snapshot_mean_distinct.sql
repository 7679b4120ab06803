-- snapshot_mean_distinct: reference statement in DuckDB SQL over the raw tables.
WITH v AS (
  SELECT DISTINCT code, item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS num FROM indicator_snapshots
  WHERE kind = 'five_year' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL
), m AS (SELECT code, item, CAST(avg(CAST(num AS DECIMAL(38,10))) AS DOUBLE) AS value FROM v GROUP BY code, item)
SELECT code, item, CASE WHEN contains(item, 'ROE') OR contains(item, '률') THEN value / 100 ELSE value END AS value FROM m
