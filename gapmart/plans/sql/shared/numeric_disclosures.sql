-- Every statement, with its 13 metrics as numbers.
WITH parsed AS (
    SELECT line_no, filed_at, company, sector, region,
        TRY_CAST(regexp_extract(
            COLUMNS('^(men|women|.*_pct|.*_age)$'), '\A${blank}*(${decimal})${blank}*\z', 1
        ) AS DOUBLE) AS "\0"
    FROM disclosures
)
SELECT line_no, filed_at, company, sector, region,
    nullif(nullif(COLUMNS('^(men|women|.*_pct|.*_age)$'), 'inf'::DOUBLE), '-inf'::DOUBLE) AS "\0"
FROM parsed
