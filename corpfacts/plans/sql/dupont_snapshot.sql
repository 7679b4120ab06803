-- dupont_snapshot: reference statement in DuckDB SQL over the raw tables.
WITH n AS (
  SELECT code, item, value FROM indicator_snapshots WHERE kind = 'recent'
  QUALIFY row_number() OVER (PARTITION BY code, item ORDER BY snapshot_id DESC, value DESC) = 1
), d AS (
  SELECT code, regexp_extract(value, '^\s*([^=]+)=\(([^)]*)\)\*\(([^)]*)\)\*\(([^)]*)\)\s*$', ['roe', 'ros', 'sa', 'ae']) AS f
  FROM n WHERE item = 'DuPont ROE' AND regexp_matches(value, '^\s*([^=]+)=\(([^)]*)\)\*\(([^)]*)\)\*\(([^)]*)\)\s*$')
), all_rows AS (
  SELECT code, item || '_r' AS item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS value FROM n WHERE item <> 'DuPont ROE'
  UNION ALL SELECT code, 'ROE_r', (CASE WHEN regexp_full_match(replace(replace(f.roe, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(f.roe, ',', ''), '%', '') AS DOUBLE) END) / 100 FROM d
  UNION ALL SELECT code, 'ROS_r', (CASE WHEN regexp_full_match(replace(replace(f.ros, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(f.ros, ',', ''), '%', '') AS DOUBLE) END) FROM d
  UNION ALL SELECT code, 'S/A_r', (CASE WHEN regexp_full_match(replace(replace(f.sa, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(f.sa, ',', ''), '%', '') AS DOUBLE) END) FROM d
  UNION ALL SELECT code, 'A/E_r', (CASE WHEN regexp_full_match(replace(replace(f.ae, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(f.ae, ',', ''), '%', '') AS DOUBLE) END) FROM d
)
SELECT code, item, value FROM all_rows WHERE value IS NOT NULL
