WITH stated AS (
    SELECT sector, sum(women) AS women, sum(men) AS men, count(*) AS statements
    FROM ${statements}
    GROUP BY sector
), counted AS (
    SELECT members.sector, sum(women) AS star_women, sum(men) AS star_men
    FROM ${statements} AS figures
    JOIN ${company_members} AS members ON figures.company IS NOT DISTINCT FROM members.company
    GROUP BY members.sector
)
SELECT stated.*, star_women, star_men
FROM stated LEFT JOIN counted ON stated.sector IS NOT DISTINCT FROM counted.sector
