WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY company ORDER BY report_year)
        - row_number() OVER (PARTITION BY company, sector, region ORDER BY report_year) AS run
    FROM ${yearly_statements}
), versions AS (
    SELECT company, sector, region, min(report_year) AS valid_from,
        max(report_year) AS last_reported, count(*) AS statements
    FROM runs GROUP BY company, sector, region, run
)
SELECT row_number() OVER (ORDER BY valid_from, company) AS version_id, company, sector, region,
    valid_from, lead(valid_from) OVER (PARTITION BY company ORDER BY valid_from) - 1 AS valid_to,
    last_reported, statements
FROM versions
