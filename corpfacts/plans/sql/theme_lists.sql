-- theme_lists: reference statement in DuckDB SQL over the raw tables.
WITH l AS (
  SELECT code, regexp_replace(group_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS theme, batch_id, ordinal FROM memberships
  WHERE kind = 'theme' AND code IS NOT NULL AND code IN (SELECT code FROM listings WHERE source = 'exchange' AND code IS NOT NULL)
),
p AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY code, theme ORDER BY batch_id, ordinal) = 1)
SELECT code, string_agg(theme, ', ' ORDER BY batch_id, ordinal) AS themes,
       CAST(count(*) AS INTEGER) AS theme_count
FROM p GROUP BY code
