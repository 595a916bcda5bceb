WITH earlier AS (
    SELECT DISTINCT ON (company) * FROM company_lookup ORDER BY company_id DESC
), later AS (
    SELECT DISTINCT ON (company) * FROM disclosures ORDER BY line_no DESC
), compared AS (
    SELECT company,
        CASE
            WHEN company_id IS NULL THEN 'new'
            WHEN line_no IS NULL THEN 'gone'
            WHEN earlier.sector IS DISTINCT FROM later.sector THEN 'moved'
            WHEN earlier.region IS DISTINCT FROM later.region THEN 'moved'
        END AS change,
        earlier.sector AS old_sector, earlier.region AS old_region,
        later.sector AS new_sector, later.region AS new_region
    FROM earlier FULL JOIN later USING (company)
)
SELECT * FROM compared ANTI JOIN blocklist USING (company)
WHERE company IS NOT NULL AND change IS NOT NULL
