SELECT 'field' AS dimension, field AS value, count(*) AS row_count
FROM ${enrolment_rows} AS totals
ANTI JOIN field_lookup ON totals.field IS NOT DISTINCT FROM field_lookup.field
WHERE is_total
GROUP BY 2
UNION ALL
SELECT 'year', if(year IS NULL, NULL, academic_year[1:4]), count(*)
FROM ${enrolment_rows} ANTI JOIN year_lookup ON year = year_value
WHERE is_total
GROUP BY 2
UNION ALL
SELECT 'company', company, count(*)
FROM ${statements} AS statements
ANTI JOIN company_lookup ON statements.company IS NOT DISTINCT FROM company_lookup.company
GROUP BY 2
