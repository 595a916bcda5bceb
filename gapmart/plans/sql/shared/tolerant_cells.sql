-- The cleaned cells of the statement files, split at every semicolon and comma.
WITH split AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r\z', '') AS line,
        string_split(replace(line, ',', ';'), ';') AS cells
    FROM disclosure_lines
    WHERE line <> ''
), records AS (
    SELECT line_id, cells, first_value(cells) OVER file AS header
    FROM split
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
    QUALIFY row_number() OVER file > 1 AND len(cells) <= len(header)
), tidied AS (
    SELECT line_id, place, cells[place] AS raw,
        regexp_replace(replace(header[place], '"', ''), '${padding}', '', 'g') AS column_name,
        regexp_replace(replace(cells[place], '"', ''), '${padding}', '', 'g') AS text
    FROM (SELECT *, unnest(range(1, len(header) + 1)) AS place FROM records)
)
SELECT line_id, place::INTEGER AS position, column_name,
    CASE WHEN raw NOT IN ${missing_markers} AND text NOT IN ${masked_nulls} THEN text END AS cell
FROM tidied
