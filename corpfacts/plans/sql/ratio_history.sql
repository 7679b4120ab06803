-- ratio_history: reference statement in DuckDB SQL over the raw tables.
WITH r AS (
  SELECT code, trim(basis) AS basis_raw, frequency, (CASE WHEN regexp_full_match(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) AS period, trim(string_split(replace(item, '계산에 참여한 계정 펼치기', ''), chr(160))[-1], ' ') AS item,
         (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS value, loaded_at, batch_id, ordinal
  FROM metric_rows WHERE source = 'ratio' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) IS NOT NULL
)
SELECT code, basis_raw, frequency, period, item, value, loaded_at FROM r
QUALIFY row_number() OVER (PARTITION BY code, basis_raw, frequency, period, item ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
