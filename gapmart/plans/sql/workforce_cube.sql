SELECT ['sector_region', 'sector', 'region', 'all'][grouping(sector, region) + 1] AS level,
    sector, region, count(*) AS statements, count(DISTINCT company) AS companies,
    sum(women) AS women, sum(men) AS men,
    avg(board_pct) AS mean_board_pct, avg(management_pct) AS mean_management_pct
FROM ${statements}
GROUP BY CUBE (sector, region)
HAVING count(*) > 0
