WITH records AS (
    SELECT line_id, header, cells,
        cells[list_position(header, 'company')] AS company,
        dense_rank() OVER (ORDER BY cells[list_position(header, 'sector')] NULLS LAST) AS sector_id,
        dense_rank() OVER (ORDER BY cells[list_position(header, 'region')] NULLS LAST) AS region_id
    FROM ${file_lines}
    WHERE source = 'disclosure_lines' AND is_record AND len(cells) <= len(header) AND list_has_all(
        header, (SELECT list(metric) || ['company', 'sector', 'region'] FROM ${metrics})
    )
), kept AS (
    SELECT * FROM records ANTI JOIN blocklist USING (company)
), members AS (
    SELECT row_number() OVER (ORDER BY min(line_id)) AS company_id, company, sector_id, region_id
    FROM kept
    GROUP BY company, sector_id, region_id
), figures AS (
    SELECT line_id, company, metric_no, metric, TRY_CAST(regexp_extract(
        cells[list_position(header, metric)], '\A${blank}*(${decimal})${blank}*\z', 1
    ) AS DOUBLE) AS value
    FROM (SELECT *, unnest(list_distinct(header)) AS metric FROM kept)
    JOIN ${metrics} USING (metric)
)
SELECT row_number() OVER (ORDER BY metric_no, line_id, company_id) AS fact_id, metric, company_id,
    members.company, sector_id, region_id, value, 1::BIGINT AS year_id
FROM figures JOIN members ON figures.company IS NOT DISTINCT FROM members.company
WHERE isfinite(value)
