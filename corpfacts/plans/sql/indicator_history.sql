-- indicator_history: reference statement in DuckDB SQL over the raw tables.
WITH r AS (
  SELECT code, frequency, trim(period) AS period_label, item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS value, loaded_at, batch_id, ordinal
  FROM metric_rows WHERE source = 'indicator' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL
)
SELECT code, frequency, period_label, (CASE WHEN regexp_full_match(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}년(0[1-9]|1[0-2])월') THEN make_date(CAST(substr(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(regexp_extract(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '년([0-9]+)월', 1) AS INTEGER), 1) WHEN regexp_full_match(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '[0-9]{2}년(0[1-9]|1[0-2])월') THEN make_date(2000 + CAST(substr(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), 1, 2) AS INTEGER), CAST(regexp_extract(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '년([0-9]+)월', 1) AS INTEGER), 1) END) AS period, item, value, loaded_at FROM r
QUALIFY row_number() OVER (PARTITION BY code, frequency, period_label, item ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
