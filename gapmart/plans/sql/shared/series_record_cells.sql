WITH columns AS (
    SELECT *, regexp_replace(header[place], '${padding}', '', 'g') AS name
    FROM (SELECT *, unnest(range(2, len(header) + 1)) AS place FROM ${series_records})
)
SELECT line_id, name::INTEGER AS year, file_name, cells[1] AS series_key, cells[place] AS cell
FROM columns
WHERE regexp_full_match(name, '[0-9]{4}')
QUALIFY place = min(place) OVER (PARTITION BY line_id, name)
