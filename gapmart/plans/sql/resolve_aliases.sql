SELECT * REPLACE (coalesce(loadable, false) AS loadable)
FROM (SELECT DISTINCT file_name FROM enrolment_lines)
LEFT JOIN ${enrolment_roles} USING (file_name)
