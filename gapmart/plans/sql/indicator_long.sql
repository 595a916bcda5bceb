SELECT line_no, year, geo, measure, method, value FROM ${observations}
