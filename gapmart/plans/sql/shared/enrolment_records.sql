SELECT line_id, file_name,
    cells[list_position(header, year_column)] AS academic_year,
    cells[list_position(header, institution_column)] AS institution,
    cells[list_position(header, field_column)] AS field,
    cells[list_position(header, sex_column)] AS sex,
    TRY_CAST(regexp_extract(
        cells[list_position(header, count_column)], '\A${blank}*([+-]?[0-9]+)${blank}*\z', 1
    ) AS BIGINT) AS students
FROM ${file_lines} JOIN ${enrolment_roles} USING (file_name)
WHERE source = 'enrolment_lines' AND is_record AND loadable AND len(cells) <= len(header)
