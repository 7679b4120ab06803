-- industry_memberships: reference statement in DuckDB SQL over the raw tables.
SELECT DISTINCT code, regexp_replace(group_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS industry FROM memberships
WHERE kind = 'industry' AND code IS NOT NULL AND code IN (SELECT code FROM listings WHERE source = 'exchange' AND code IS NOT NULL)
