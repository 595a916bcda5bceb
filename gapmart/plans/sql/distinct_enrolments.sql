SELECT row_number() OVER (ORDER BY line_no) AS position, *
FROM (
    SELECT min(line_no) AS line_no, academic_year, institution_code, institution, course_code,
        degree_level, field, sex, students, count(*) AS copies
    FROM enrolments
    GROUP BY ALL
)
