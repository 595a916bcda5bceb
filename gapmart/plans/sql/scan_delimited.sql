WITH records AS (
    SELECT line_id, file_name, header,
        CASE
            WHEN NOT list_has_all(header, (SELECT list(metric) || ['company'] FROM ${metrics}))
                THEN 'missing_column'
            WHEN len(cells) > len(header) THEN 'over_long'
            ELSE 'ok'
        END AS status,
        cells
    FROM ${file_lines}
    WHERE source = 'disclosure_lines' AND is_record
)
SELECT line_id, file_name, status,
    usable[list_position(header, 'company')] AS company,
    usable[list_position(header, 'men')] AS men,
    usable[list_position(header, 'women')] AS women,
    usable[list_position(header, 'board_pct')] AS board_pct,
    usable[list_position(header, 'management_pct')] AS management_pct,
    usable[list_position(header, 'pay_pct')] AS pay_pct,
    usable[list_position(header, 'staff_age')] AS staff_age,
    usable[list_position(header, 'staff_under30_pct')] AS staff_under30_pct,
    usable[list_position(header, 'staff_30_50_pct')] AS staff_30_50_pct,
    usable[list_position(header, 'staff_over50_pct')] AS staff_over50_pct,
    usable[list_position(header, 'board_age')] AS board_age,
    usable[list_position(header, 'board_under30_pct')] AS board_under30_pct,
    usable[list_position(header, 'board_30_50_pct')] AS board_30_50_pct,
    usable[list_position(header, 'board_over50_pct')] AS board_over50_pct
FROM (SELECT *, if(status = 'ok', cells, NULL) AS usable FROM records)
