-- The enrolments with their year and their sex as M or F, each null if unreadable.
SELECT *,
    TRY_CAST(regexp_extract(academic_year, '\A[0-9]{4}') AS INTEGER) AS year,
    CASE upper(regexp_replace(sex, '${padding}', '', 'g'))
        WHEN 'M' THEN 'M' WHEN 'F' THEN 'F'
    END AS sex_code,
    institution IS NOT DISTINCT FROM 'TOTALE ATENEI' AS is_total,
    coalesce(if(sex_code = 'M', students, 0), 0) AS men,
    coalesce(if(sex_code = 'F', students, 0), 0) AS women
FROM enrolments
