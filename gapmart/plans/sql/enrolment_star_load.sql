WITH totals AS (
    SELECT academic_year[1:4]::INTEGER AS year, field, sex, students,
        upper(regexp_replace(sex, '${padding}', '', 'g')) AS sex_code,
        dense_rank() OVER (ORDER BY field NULLS LAST) AS field_id
    FROM ${enrolment_records}
    WHERE institution = 'TOTALE ATENEI' AND regexp_matches(academic_year, '\A[0-9]{4}')
), years AS (
    SELECT row_number() OVER (ORDER BY year <> 2019, year) AS year_id, year
    FROM (SELECT year FROM totals UNION SELECT 2019)
)
SELECT row_number() OVER (ORDER BY year, field) AS fact_id, year_id, year, field_id, field,
    coalesce(sum(students) FILTER (sex_code = 'M'), 0)::BIGINT AS men,
    coalesce(sum(students) FILTER (sex_code = 'F'), 0)::BIGINT AS women
FROM totals JOIN years USING (year)
WHERE field IS NOT NULL AND sex IS NOT NULL
GROUP BY year_id, year, field_id, field
