-- Men and women per year and field.
SELECT year, field, sum(men)::BIGINT AS men, sum(women)::BIGINT AS women, count(*) AS source_rows
FROM ${dated_totals}
WHERE field IS NOT NULL AND sex IS NOT NULL
GROUP BY year, field
