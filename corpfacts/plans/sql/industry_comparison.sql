-- industry_comparison: reference statement in DuckDB SQL over the raw tables.
WITH s AS (SELECT * FROM {screening_table} WHERE value IS NOT NULL AND trim(industry) <> '')
SELECT a.code, a.measure, a.industry, a.value, count(*) AS companies, median(b.value) AS industry_median,
       CAST(1 + count(*) FILTER (b.value > a.value) AS INTEGER) AS rank
FROM s a JOIN s b ON b.industry = a.industry AND b.measure = a.measure
GROUP BY ALL
