SELECT row_number() OVER (ORDER BY year <> 2019, year) AS year_id, year
FROM (SELECT year FROM ${dated_totals} UNION SELECT 2019)
