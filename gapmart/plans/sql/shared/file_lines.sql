-- The non-empty lines of all deliveries, split into cells and beside their file's header.
WITH decoded AS (
    SELECT 'disclosure_lines' AS source, line_id, file_name, line_text FROM disclosure_lines
    UNION ALL
    SELECT 'indicator_lines', line_id, file_name, line_text FROM indicator_lines
    UNION ALL
    SELECT 'enrolment_lines', line_id, file_name, array_to_string(
        [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(line_bytes), '..')], ''
    )
    FROM enrolment_lines
), split AS (
    SELECT source, line_id, file_name, regexp_replace(line_text, '\r\z', '') AS line,
        CASE WHEN source = 'indicator_lines' THEN string_split(line, chr(9)) ELSE [
            if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
        ] END AS texts
    FROM decoded
    WHERE line <> ''
)
SELECT source, line_id, file_name,
    [if(list_contains(markers, text), NULL, text) FOR text IN texts] AS cells,
    first_value(texts) OVER file AS header, row_number() OVER file > 1 AS is_record
FROM (SELECT *, (SELECT list(marker) FROM ${missing_markers}) AS markers FROM split)
WINDOW file AS (PARTITION BY source, file_name ORDER BY line_id)
