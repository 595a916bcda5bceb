SELECT row_number() OVER (ORDER BY institution NULLS LAST, course_code NULLS LAST) AS offer_id,
    institution, course_code
FROM enrolments
WHERE institution IS DISTINCT FROM 'TOTALE ATENEI'
GROUP BY institution, course_code
