-- The accepted values of the series that have at most five codes, with their labels.
SELECT line_no, year, codes, replace(codes[5], '\TIME_PERIOD', '') AS geo,
    coalesce(codes[2], 'NA') || '_' || coalesce(codes[3], 'NA') AS measure,
    coalesce(codes[1], 'NA') || '_' || coalesce(codes[4], 'NA') AS method,
    accepted AS value
FROM ${series_cells}
WHERE coalesce(len(codes), 0) <= 5
