SELECT sector,
    (row_number() OVER (PARTITION BY sector ORDER BY management_pct DESC, company))::INTEGER
        AS place,
    company, management_pct
FROM (SELECT DISTINCT ON (company) * FROM ${statements} ORDER BY line_no DESC)
WHERE company IS NOT NULL AND management_pct BETWEEN 0 AND 100
QUALIFY place <= 10
