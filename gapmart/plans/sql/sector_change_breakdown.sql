WITH counted AS (
    SELECT company, sector, report_year, women, men + women AS staff
    FROM ${yearly_statements}
    WHERE men >= 0 AND women >= 0 AND men + women > 0
), sectors AS (
    SELECT sector, report_year, 100 * sum(women) / sum(staff) AS women_pct
    FROM counted GROUP BY sector, report_year
), stayed AS (
    SELECT later.sector, later.report_year, count(*) AS companies,
        sum(earlier.staff * 100 * (later.women / later.staff - earlier.women / earlier.staff))
            / sum(earlier.staff) AS own_change,
        100 * sum(later.women) / sum(later.staff)
            - 100 * sum(earlier.women) / sum(earlier.staff) AS joint_change
    FROM counted AS later JOIN counted AS earlier
        ON later.company = earlier.company AND later.report_year = earlier.report_year + 1
        AND later.sector IS NOT DISTINCT FROM earlier.sector
    GROUP BY later.sector, later.report_year
)
SELECT later.sector, later.report_year, later.women_pct,
    later.women_pct - earlier.women_pct AS change, coalesce(companies, 0) AS stayers,
    coalesce(own_change, 0) AS within_effect, coalesce(joint_change - own_change, 0) AS size_effect,
    later.women_pct - earlier.women_pct - coalesce(joint_change, 0) AS turnover_effect
FROM sectors AS later JOIN sectors AS earlier
    ON later.sector IS NOT DISTINCT FROM earlier.sector
    AND later.report_year = earlier.report_year + 1
LEFT JOIN stayed
    ON later.sector IS NOT DISTINCT FROM stayed.sector AND later.report_year = stayed.report_year
