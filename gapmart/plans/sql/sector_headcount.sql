SELECT sector, sum(women) AS women, sum(men) AS men, count(*) AS statements
FROM ${statements}
GROUP BY sector
