WITH records AS (
    SELECT source, file_name, len(cells) > len(header) AS is_over_long,
        CASE source
            WHEN 'disclosure_lines' THEN list_has_all(
                header, (SELECT list(metric) || ['company', 'sector', 'region'] FROM ${metrics})
            )
            WHEN 'enrolment_lines' THEN loadable
            ELSE true
        END AS has_columns
    FROM ${file_lines} LEFT JOIN ${enrolment_roles} USING (file_name)
    WHERE is_record
)
SELECT replace(source, '_lines', 's') AS table_name, file_name,
    CASE
        WHEN NOT has_columns THEN 'missing_column'
        WHEN is_over_long THEN 'over_long'
        ELSE 'ok'
    END AS status,
    count(*) AS records
FROM records
GROUP BY ALL
