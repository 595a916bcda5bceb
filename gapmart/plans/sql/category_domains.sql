SELECT table_name, column_name,
    (row_number() OVER (domain ORDER BY first_line_no))::INTEGER AS position, value, row_count
FROM ${domains}
WINDOW domain AS (PARTITION BY table_name, column_name)
QUALIFY count(*) OVER domain BETWEEN 2 AND 9
