SELECT row_number() OVER (ORDER BY field NULLS LAST) AS field_id, field
FROM ${dated_totals}
GROUP BY field
