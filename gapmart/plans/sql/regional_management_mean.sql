SELECT region, avg(management_pct) AS mean_management_pct, count(*) AS statements,
    count(DISTINCT company) AS companies
FROM ${statements}
WHERE management_pct IS NOT NULL
GROUP BY region
HAVING companies >= 5
