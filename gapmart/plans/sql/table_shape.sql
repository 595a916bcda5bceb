WITH files AS (
    SELECT 'disclosure_lines' AS source, file_name FROM disclosure_lines
    UNION SELECT 'indicator_lines', file_name FROM indicator_lines
    UNION SELECT 'enrolment_lines', file_name FROM enrolment_lines
)
SELECT source, file_name, coalesce(max(len(header)), 0)::INTEGER AS column_count,
    count(*) FILTER (is_record) AS record_count,
    count(*) FILTER (len(cells) < len(header)) AS short_count,
    count(*) FILTER (len(cells) > len(header)) AS long_count
FROM files LEFT JOIN ${file_lines} USING (source, file_name)
GROUP BY source, file_name
