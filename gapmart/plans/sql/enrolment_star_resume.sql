SELECT row_number() OVER (ORDER BY year, field) AS fact_id, year_id, year, field_id, field,
    men, women
FROM ${national_enrolments}
JOIN ${field_members} USING (field)
LEFT JOIN ${stored_years} USING (year)
