SELECT * FROM ${tolerant_cells}
