SELECT year, course_code, sex_code AS sex,
    (sum(students) FILTER (is_total))::BIGINT AS published,
    (sum(students) FILTER (NOT is_total))::BIGINT AS summed,
    coalesce(published, 0) - coalesce(summed, 0) AS difference,
    CASE
        WHEN published IS NULL THEN 'no_total'
        WHEN summed IS NULL THEN 'no_detail'
        ELSE 'mismatch'
    END AS status
FROM ${enrolment_rows}
WHERE COLUMNS(['course_code', 'students', 'sex_code', 'year']) IS NOT NULL
GROUP BY year, course_code, sex_code
HAVING published IS DISTINCT FROM summed
