-- page_rejects: reference statement in DuckDB SQL over the raw tables.
SELECT page_id, url, CASE WHEN regexp_replace(html, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '' THEN 'empty' ELSE 'truncated' END AS reason
FROM web_pages WHERE regexp_replace(html, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = '' OR NOT contains(html, '</html>')
