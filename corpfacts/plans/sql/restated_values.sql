-- restated_values: reference statement in DuckDB SQL over the raw tables.
WITH r AS (
  SELECT code, statement, (CASE WHEN basis LIKE '%연결%' THEN '연결' WHEN basis LIKE '%별도%' OR basis LIKE '%개별%' THEN '별도' END) AS basis, frequency, (CASE WHEN regexp_full_match(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}[/.](0[1-9]|1[0-2])') THEN make_date(CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(substr(regexp_replace(trim(period), '\s*\((E|P)\)\s*$', ''), 6, 2) AS INTEGER), 1) END) AS period,
         trim(string_split(replace(item, '계산에 참여한 계정 펼치기', ''), chr(160))[-1], ' ') AS item, item_order, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS value, batch_id, ordinal, loaded_at
  FROM statement_rows WHERE (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL AND code IN (SELECT DISTINCT code FROM reference_lists WHERE list_name = 'universe' AND code IS NOT NULL)
), per_load AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY code, statement, basis, frequency, period, item, item_order, batch_id
                             ORDER BY ordinal) = 1
), paired AS (
  SELECT *, lag(value) OVER w AS old_value, lag(batch_id) OVER w AS old_batch_id FROM per_load
  WINDOW w AS (PARTITION BY code, statement, basis, frequency, period, item, item_order ORDER BY loaded_at, batch_id)
)
SELECT code, statement, basis, frequency, period, item, item_order, batch_id AS new_batch_id,
       old_batch_id, old_value, value AS new_value, loaded_at
FROM paired WHERE old_batch_id IS NOT NULL AND old_value IS DISTINCT FROM value
