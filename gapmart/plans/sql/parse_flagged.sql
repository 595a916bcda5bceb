SELECT line_no, year, series_key, published AS value,
    nullif(array_to_string(flags, ''), '') AS flags
FROM ${series_cells}
