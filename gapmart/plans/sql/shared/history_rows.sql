-- The dated statements of the companies that are not blocklisted, with their metrics as numbers.
WITH parsed AS (
    SELECT line_no, report_year, filed_at, company, sector, region,
        TRY_CAST(regexp_extract(
            COLUMNS('^(men|women|.*_pct|.*_age)$'), '\A${blank}*(${decimal})${blank}*\z', 1
        ) AS DOUBLE) AS "\0"
    FROM disclosure_history ANTI JOIN blocklist USING (company)
    WHERE report_year IS NOT NULL
)
SELECT line_no, report_year, filed_at, company, sector, region,
    nullif(nullif(COLUMNS('^(men|women|.*_pct|.*_age)$'), 'inf'::DOUBLE), '-inf'::DOUBLE) AS "\0"
FROM parsed
