WITH levels AS (
    SELECT field, year, degree_level, sum(women)::BIGINT AS women, sum(men)::BIGINT AS men,
        sum(women) / nullif(sum(women + men), 0) AS women_share
    FROM ${dated_totals}
    WHERE COLUMNS(['field', 'sex', 'degree_level']) IS NOT NULL
    GROUP BY field, year, degree_level
)
SELECT levels.*, levels.women_share - entry.women_share AS change_from_entry
FROM levels
LEFT JOIN (SELECT * FROM levels WHERE degree_level = 'first') AS entry USING (field, year)
