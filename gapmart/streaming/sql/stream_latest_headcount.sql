SELECT sector, count(*) AS companies, sum(women) AS women, sum(men) AS men
FROM (
    SELECT DISTINCT ON (company) * FROM ${statements}
    ORDER BY filed_at DESC NULLS LAST, line_no DESC
)
WHERE company IS NOT NULL
GROUP BY sector
