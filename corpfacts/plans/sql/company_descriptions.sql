-- company_descriptions: reference statement in DuckDB SQL over the raw tables.
SELECT code, trim(regexp_replace(regexp_replace(replace(regexp_replace(replace(body, chr(160), ' '), '[\r\n\t]', '', 'g'), '동사는', ''), ', *', ', ', 'g'), ' {2,}', ' ', 'g'), ' ') AS description, loaded_at
FROM company_texts WHERE kind = 'description'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC, body DESC) = 1
