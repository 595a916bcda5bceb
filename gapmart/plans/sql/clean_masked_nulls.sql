WITH tidied AS (
    SELECT line_no, regexp_replace(
        replace(COLUMNS(* EXCLUDE (line_no, filed_at)), '"', ''), '${padding}', '', 'g'
    )
    FROM disclosures
)
SELECT line_no, nullif(regexp_replace(
    COLUMNS(* EXCLUDE line_no), '\A(N\.A\.|n\.d\.|ND|-|\.\.|n\.q\.|N/A|NaN|None)\z', ''
), '')
FROM tidied
