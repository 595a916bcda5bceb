WITH university AS (
    SELECT sector, 100 * sum(women) / nullif(sum(women + men), 0) AS at_university
    FROM (SELECT DISTINCT sector, field FROM sector_fields)
    LEFT JOIN (SELECT * FROM ${national_enrolments} WHERE year = 2019) USING (field)
    GROUP BY sector
), employment AS (
    SELECT sector,
        100 * sum(women) FILTER (men IS NOT NULL) / nullif(sum(women + men), 0) AS in_workforce,
        avg(management_pct) AS in_management, avg(board_pct) AS on_board
    FROM ${statements}
    GROUP BY sector
), stages AS (
    SELECT sector, unnest([1, 2, 3, 4]) AS stage_no,
        unnest(['university', 'workforce', 'management', 'board']) AS stage,
        unnest([at_university, in_workforce, in_management, on_board]) AS women_pct
    FROM university LEFT JOIN employment USING (sector)
)
SELECT *, women_pct - lag(women_pct) OVER (PARTITION BY sector ORDER BY stage_no) AS change
FROM stages
