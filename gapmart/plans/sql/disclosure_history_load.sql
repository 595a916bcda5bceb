WITH dated AS (
    SELECT * FROM disclosure_history WHERE report_year IS NOT NULL
), years AS (
    SELECT row_number() OVER (ORDER BY report_year <> 2019, report_year) AS year_id, report_year
    FROM (SELECT report_year FROM dated UNION SELECT 2019)
), sectors AS (
    SELECT row_number() OVER (ORDER BY min(report_year), sector NULLS LAST) AS sector_id, sector
    FROM dated GROUP BY sector
), regions AS (
    SELECT row_number() OVER (ORDER BY min(report_year), region NULLS LAST) AS region_id, region
    FROM dated GROUP BY region
), firsts AS (
    SELECT *, min([report_year, line_no]) OVER (PARTITION BY company, sector, region) AS first_seen
    FROM ${history_rows}
), keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY first_seen) AS company_id FROM firsts
), cells AS (
    UNPIVOT keyed ON COLUMNS('^(men|women|.*_pct|.*_age)$') INTO NAME metric VALUE value
)
SELECT row_number() OVER (ORDER BY report_year, metric_no, line_no) AS fact_id, line_no,
    report_year, year_id, company_id, sector_id, region_id, metric, value
FROM cells JOIN ${metrics} USING (metric) JOIN years USING (report_year)
JOIN sectors ON cells.sector IS NOT DISTINCT FROM sectors.sector
JOIN regions ON cells.region IS NOT DISTINCT FROM regions.region
