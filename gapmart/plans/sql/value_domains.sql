SELECT column_name, first_line_no, value, row_count FROM ${domains} WHERE table_name = 'disclosures'
