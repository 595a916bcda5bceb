WITH keyed AS (
    SELECT line_no, company,
        dense_rank() OVER (ORDER BY sector NULLS LAST) AS sector_id,
        dense_rank() OVER (ORDER BY region NULLS LAST) AS region_id
    FROM disclosures
)
SELECT row_number() OVER (ORDER BY min(line_no)) AS company_id, company, sector_id, region_id
FROM keyed ANTI JOIN blocklist USING (company)
GROUP BY company, sector_id, region_id
