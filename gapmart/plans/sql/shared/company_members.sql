-- The distinct companies in order of first appearance.
SELECT row_number() OVER (ORDER BY min(line_no)) AS company_id, company, sector, region
FROM disclosures ANTI JOIN blocklist USING (company)
GROUP BY company, sector, region
