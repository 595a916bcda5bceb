SELECT if(grouping(sector) = 1, 'all', 'sector') AS scope, sector, count(*) AS companies,
    count(*) FILTER (figures = 0) AS silent, silent / nullif(companies, 0) AS silent_share
FROM (SELECT sector, count(pay_pct) AS figures FROM ${statements} GROUP BY company, sector, region)
GROUP BY ROLLUP (sector)
