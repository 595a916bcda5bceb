SELECT row_number() OVER (ORDER BY metric_no, line_no, company_id) AS fact_id, metric, company_id,
    value, 1::BIGINT AS year_id
FROM ${metric_values} AS figures
JOIN ${metrics} USING (metric)
JOIN ${company_members} AS members ON figures.company IS NOT DISTINCT FROM members.company
