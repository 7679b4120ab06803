-- indicator_series: reference statement in DuckDB SQL over the raw tables.
WITH h AS (SELECT * FROM (
WITH r AS (
  SELECT code, frequency, trim(period) AS period_label, item, (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) AS value, loaded_at, batch_id, ordinal
  FROM metric_rows WHERE source = 'indicator' AND (CASE WHEN regexp_full_match(replace(replace(value, ',', ''), '%', ''), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(replace(value, ',', ''), '%', '') AS DOUBLE) END) IS NOT NULL
)
SELECT code, frequency, period_label, (CASE WHEN regexp_full_match(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '[0-9]{4}년(0[1-9]|1[0-2])월') THEN make_date(CAST(substr(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), 1, 4) AS INTEGER), CAST(regexp_extract(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '년([0-9]+)월', 1) AS INTEGER), 1) WHEN regexp_full_match(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '[0-9]{2}년(0[1-9]|1[0-2])월') THEN make_date(2000 + CAST(substr(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), 1, 2) AS INTEGER), CAST(regexp_extract(regexp_replace(trim(period_label), '\s*\((E|P)\)\s*$', ''), '년([0-9]+)월', 1) AS INTEGER), 1) END) AS period, item, value, loaded_at FROM r
QUALIFY row_number() OVER (PARTITION BY code, frequency, period_label, item ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
) WHERE period IS NOT NULL),
fm AS (
  SELECT code, TRY_CAST(regexp_extract(fiscal_month, '([0-9]+)', 1) AS INTEGER) AS fiscal_month FROM listings
  WHERE source = 'corp_list' AND code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC, batch_id DESC, ordinal ASC) = 1
), two AS (
  SELECT code, period FROM (
    SELECT code, period, row_number() OVER (PARTITION BY code ORDER BY period DESC) AS rk
    FROM (SELECT DISTINCT code, period FROM h WHERE frequency = '연간')
  ) WHERE rk <= 2
), partial AS (
  SELECT two.code, two.period FROM two JOIN fm ON fm.code = two.code
  WHERE fm.fiscal_month IS NULL OR month(two.period) <> fm.fiscal_month
), kept AS (
  SELECT h.* FROM h
  WHERE NOT (coalesce(h.frequency = '연간', false) AND EXISTS (SELECT 1 FROM partial x WHERE x.code = h.code AND x.period = h.period))
), ren AS (
  SELECT code, frequency, period, loaded_at, period_label,
         CASE item WHEN '시가' THEN '시가배당률' WHEN '주당' THEN '주당배당금'
                   WHEN '주당순이익(EPS,개별)' THEN 'EPS (개별)' WHEN '주당순이익(EPS,연결지배)' THEN 'EPS (연결지배)'
                   WHEN '주당순자산(지분법)' THEN 'BPS (지분법)' ELSE item END AS item, value
  FROM kept
), one AS (
  SELECT * FROM ren
  QUALIFY row_number() OVER (PARTITION BY code, frequency, period, item ORDER BY loaded_at DESC, period_label DESC) = 1
)
SELECT code, frequency, period, item,
       CASE WHEN contains(item, 'ROE') OR contains(item, '률') THEN value / 100 ELSE value END AS value
FROM one
