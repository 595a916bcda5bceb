SELECT row_number() OVER (ORDER BY field NULLS LAST) AS field_id, field
FROM enrolments
WHERE institution = 'TOTALE ATENEI'
GROUP BY field
