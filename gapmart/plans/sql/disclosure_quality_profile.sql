WITH cells AS (
    SELECT *, TRY_CAST(regexp_extract(cell, '\A${decimal}\z') AS DOUBLE) AS number
    FROM ${tolerant_cells}
    QUALIFY position = min(position) OVER (PARTITION BY line_id, column_name)
), typed AS (
    SELECT *, bool_and(cell IS NULL OR coalesce(isfinite(number), false))
        OVER (PARTITION BY column_name) AS is_numeric
    FROM cells
), domain AS (
    SELECT column_name, min(line_id) AS first_line, first(cell ORDER BY line_id) AS value,
        min(number) FILTER (is_numeric) AS number, count(*) AS cells
    FROM typed
    GROUP BY column_name, if(is_numeric, number, NULL), if(is_numeric, NULL, cell)
), header_cells AS (
    SELECT unnest(regexp_split_to_array(arg_min(line_text, line_id), '[;,]')) AS name
    FROM disclosure_lines
    WHERE line_text NOT IN ('', chr(13))
    GROUP BY file_name
), names AS (
    SELECT DISTINCT regexp_replace(replace(name, '"', ''), '${padding}', '', 'g') AS column_name
    FROM header_cells
)
SELECT column_name,
    coalesce(sum(cells), 0)::BIGINT AS row_count,
    coalesce(sum(cells) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(cells) AS distinct_count,
    if(distinct_count BETWEEN 2 AND 9, string_agg(value, '|' ORDER BY first_line), NULL)
        AS categories,
    if(distinct_count BETWEEN 2 AND 9, NULL, min(number)) AS min_value,
    if(distinct_count BETWEEN 2 AND 9, NULL, max(number)) AS max_value
FROM names LEFT JOIN domain USING (column_name)
GROUP BY column_name
