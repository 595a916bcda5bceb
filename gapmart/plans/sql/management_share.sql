SELECT line_no,
    row_number() OVER (ORDER BY sector NULLS LAST, company NULLS LAST, line_no) AS position,
    sector, company, management_pct
FROM ${statements}
WHERE management_pct IS NOT NULL
