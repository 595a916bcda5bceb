WITH totals AS (
    SELECT academic_year[1:4]::INTEGER AS year, field, sex, students,
        upper(regexp_replace(sex, '${padding}', '', 'g')) AS sex_code
    FROM ${enrolment_records}
    WHERE institution = 'TOTALE ATENEI' AND regexp_matches(academic_year, '\A[0-9]{4}')
), years AS (
    SELECT * FROM ${stored_years}
    UNION ALL
    SELECT year, (SELECT coalesce(max(year_id), 0) FROM year_lookup)
        + row_number() OVER (ORDER BY year)
    FROM (SELECT year FROM totals EXCEPT SELECT year_value FROM year_lookup)
), fields AS (
    SELECT field, min(field_id) AS field_id FROM field_lookup GROUP BY field
    UNION ALL
    SELECT field, (SELECT coalesce(max(field_id), 0) FROM field_lookup)
        + row_number() OVER (ORDER BY field NULLS LAST)
    FROM (SELECT field FROM totals EXCEPT SELECT field FROM field_lookup)
), series AS (
    SELECT line_id FROM ${series_records} WHERE coalesce(len(string_split(cells[1], ',')), 0) <= 5
)
SELECT 'enrolment' AS fact, year, year_id, field, field_id,
    coalesce(sum(students) FILTER (sex_code = 'M'), 0)::BIGINT AS men,
    coalesce(sum(students) FILTER (sex_code = 'F'), 0)::BIGINT AS women,
    NULL::BIGINT AS observations
FROM totals JOIN years USING (year) JOIN fields USING (field)
WHERE sex IS NOT NULL
GROUP BY year, year_id, field, field_id
UNION ALL
SELECT 'observation', year, year_id, NULL, NULL, NULL, NULL, count(*)
FROM ${series_record_cells} JOIN series USING (line_id) LEFT JOIN years USING (year)
GROUP BY year, year_id
