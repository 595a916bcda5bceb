SELECT year, nullif(array_to_string(flags, ' '), '') AS flags, count(*) AS cells,
    count(published) AS numbers, count(published) - count(accepted) AS lost
FROM ${series_cells}
GROUP BY 1, 2
