WITH per_field AS (
    SELECT institution, year, sum(men) AS men, sum(women) AS women,
        sum(men) / nullif(sum(sum(men)) OVER cohort, 0) AS of_men,
        sum(women) / nullif(sum(sum(women)) OVER cohort, 0) AS of_women
    FROM ${enrolment_rows}
    WHERE COLUMNS(['institution', 'field', 'year', 'sex_code']) IS NOT NULL AND students > 0
    GROUP BY institution, year, field
    WINDOW cohort AS (PARTITION BY institution, year)
)
SELECT institution, year, count(*) AS fields, sum(men)::BIGINT AS men, sum(women)::BIGINT AS women,
    sum(abs(of_women - of_men)) / 2 AS dissimilarity
FROM per_field
GROUP BY institution, year
