WITH pairs (table_name, determinant, dependent, key_value, value) AS (
    SELECT 'disclosures', 'company', 'sector', company, sector FROM disclosures
    UNION ALL
    SELECT 'disclosures', 'company', 'region', company, region FROM disclosures
    UNION ALL
    SELECT 'disclosures', 'registry_code', 'company', registry_code, company FROM disclosures
    UNION ALL
    SELECT 'enrolments', 'institution_code', 'institution', institution_code, institution
    FROM enrolments
    UNION ALL
    SELECT 'enrolments', 'course_code', 'field', course_code, field FROM enrolments
)
SELECT table_name, determinant, dependent, key_value, count(DISTINCT [value]) AS value_count,
    count(*) AS row_count
FROM pairs
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING value_count > 1
