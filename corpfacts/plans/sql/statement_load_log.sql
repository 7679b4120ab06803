-- statement_load_log: reference statement in DuckDB SQL over the raw tables.
WITH t AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY batch_id) AS load_time,
         CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END AS num,
         CASE WHEN contains(basis, '연결') THEN '연결' ELSE '별도' END AS canonical,
         trim(split_part(replace(item, '계산에 참여한 계정 펼치기', ''), chr(160), -1)) AS label
  FROM statement_rows
  WHERE code IN (SELECT code FROM reference_lists WHERE list_name = 'universe')
), f AS (
  SELECT * FROM t WHERE num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id, code, statement, canonical, frequency, period, label, item_order
                             ORDER BY ordinal) = 1
), p AS (
  SELECT *, lag(num) OVER (PARTITION BY code, statement, canonical, frequency, period, label, item_order
                           ORDER BY load_time, batch_id) AS before
  FROM f
), c AS (
  SELECT batch_id, code, count(*) FILTER (before IS NULL) AS added, count(*) FILTER (before <> num) AS changed,
         count(*) FILTER (before = num) AS unchanged
  FROM p GROUP BY ALL
), n AS (
  SELECT batch_id, code, max(load_time) AS loaded_at, count(*) AS rows, count(*) FILTER (num IS NULL) AS missing
  FROM t GROUP BY ALL
)
SELECT n.*, coalesce(added, 0) AS added, coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged,
       CAST(sum(coalesce(added, 0)) OVER (PARTITION BY n.code ORDER BY n.loaded_at, n.batch_id) AS BIGINT) AS history_rows
FROM n LEFT JOIN c ON c.batch_id = n.batch_id AND c.code = n.code
