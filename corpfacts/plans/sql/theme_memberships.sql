-- theme_memberships: reference statement in DuckDB SQL over the raw tables.
WITH l AS (
  SELECT code, regexp_replace(group_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS theme, batch_id, ordinal FROM memberships
  WHERE kind = 'theme' AND code IS NOT NULL AND code IN (SELECT code FROM listings WHERE source = 'exchange' AND code IS NOT NULL)
)
SELECT code, theme, min(batch_id) AS first_seen_batch FROM l GROUP BY code, theme
