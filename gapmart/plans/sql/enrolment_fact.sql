SELECT row_number() OVER (ORDER BY year, field) AS fact_id, men, women, field_id, year_id,
    year, field
FROM ${national_enrolments}
LEFT JOIN (SELECT field, min(field_id) AS field_id FROM field_lookup GROUP BY field) USING (field)
LEFT JOIN ${stored_years} USING (year)
