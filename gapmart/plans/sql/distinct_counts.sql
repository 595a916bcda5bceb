SELECT column_name, count(first_line_no) AS distinct_count
FROM (SELECT column_name FROM (DESCRIBE disclosures) WHERE column_type = 'VARCHAR')
LEFT JOIN (SELECT * FROM ${domains} WHERE table_name = 'disclosures') USING (column_name)
GROUP BY column_name
