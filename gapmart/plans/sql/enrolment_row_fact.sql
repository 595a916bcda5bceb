SELECT row_number() OVER (ORDER BY line_no) AS fact_id, students, field_id, year_id
FROM ${dated_totals} AS totals
JOIN ${year_members} USING (year)
JOIN ${field_members} AS fields ON totals.field IS NOT DISTINCT FROM fields.field
