WITH yearly AS (
    SELECT field, year, women, men, women / nullif(women + men, 0) AS women_share
    FROM ${national_enrolments}
)
SELECT later.*, later.women - earlier.women AS women_change,
    later.women_share - earlier.women_share AS share_change
FROM yearly AS later
LEFT JOIN yearly AS earlier ON earlier.field = later.field AND earlier.year = later.year - 1
