-- narratives: reference statement in DuckDB SQL over the raw tables.
WITH n AS (
  SELECT * FROM company_texts WHERE kind = 'narrative'
  QUALIFY row_number() OVER (PARTITION BY code, section ORDER BY loaded_at DESC, as_of DESC, body DESC) = 1
)
SELECT code, section, (CASE WHEN regexp_full_match(regexp_replace(trim(as_of), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(as_of), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(as_of), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) AS as_of, trim(regexp_replace(regexp_replace(replace(body, chr(160), ' '), '[\r\n\t]', '', 'g'), ' {2,}', ' ', 'g'), ' ') AS body FROM n
