WITH cells AS (
    SELECT metric, cell, count(*) AS row_count, min(line_no) AS first_line_no,
        regexp_replace(replace(cell, '"', ''), '${padding}', '', 'g') AS text
    FROM (SELECT * FROM disclosures ANTI JOIN blocklist USING (company))
    UNPIVOT (cell FOR metric IN (COLUMNS('^(men|women|.*_pct|.*_age)$')))
    GROUP BY metric, cell
), judged AS (
    SELECT *, [
        regexp_full_match(form, '${blank}*${decimal}${blank}*')
            AND coalesce(isfinite(TRY_CAST(form AS DOUBLE)), false)
        FOR form IN [cell, text, replace(text, ',', '.')]
    ] AS is_number
    FROM cells
)
SELECT metric, cell,
    CASE
        WHEN text IN ${masked_nulls} THEN 'masked'
        WHEN text = 'N.R.' THEN 'not_reported'
        WHEN is_number[2] THEN 'wrapped'
        WHEN is_number[3] THEN 'decimal_comma'
        ELSE 'other'
    END AS reason,
    row_count, first_line_no
FROM judged
WHERE NOT is_number[1]
