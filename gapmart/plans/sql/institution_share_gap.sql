WITH shares AS (
    SELECT institution, field, year, sum(men)::BIGINT AS men, sum(women)::BIGINT AS women,
        sum(women) / nullif(sum(women + men), 0) AS women_share
    FROM ${enrolment_rows}
    WHERE COLUMNS(['institution', 'field', 'year', 'sex_code']) IS NOT NULL
    GROUP BY institution, field, year
), nation AS (
    SELECT field, year, women_share AS national_share
    FROM shares
    WHERE institution = 'TOTALE ATENEI'
)
SELECT *, women_share - national_share AS difference
FROM shares LEFT JOIN nation USING (field, year)
WHERE institution <> 'TOTALE ATENEI'
