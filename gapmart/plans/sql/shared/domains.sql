-- The distinct cleaned values of every text column of the statements and the enrolments.
WITH raw AS (
    SELECT 'disclosures' AS table_name, line_no, column_name, cell FROM disclosures
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no, filed_at))))
    UNION ALL
    SELECT 'enrolments', line_no, column_name, cell FROM enrolments
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no, filed_at, students)))
    )
), tidied AS (
    SELECT *, regexp_replace(replace(cell, '"', ''), '${padding}', '', 'g') AS bare FROM raw
), cleaned AS (
    SELECT *, TRY_CAST(regexp_extract(text, '\A${decimal}\z') AS DOUBLE) AS number
    FROM (SELECT *, CASE WHEN bare NOT IN ${masked_nulls} THEN bare END AS text FROM tidied)
), typed AS (
    SELECT *, bool_and(text IS NULL OR coalesce(isfinite(number), false))
        OVER (PARTITION BY table_name, column_name) AS is_numeric
    FROM cleaned
)
SELECT table_name, column_name, min(line_no) AS first_line_no,
    first(text ORDER BY line_no) AS value, min(number) FILTER (is_numeric) AS number,
    count(*) AS row_count
FROM typed
GROUP BY table_name, column_name, if(is_numeric, number, NULL), if(is_numeric, NULL, text)
