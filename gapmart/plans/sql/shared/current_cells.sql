-- The cells of the last row of each series key, null included.
SELECT * FROM ${series_cells} QUALIFY line_no = max(line_no) OVER (PARTITION BY series_key)
