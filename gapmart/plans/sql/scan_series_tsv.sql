SELECT * FROM ${series_record_cells}
