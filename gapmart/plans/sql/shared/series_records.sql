SELECT * FROM ${file_lines}
WHERE source = 'indicator_lines' AND is_record AND len(cells) <= len(header)
