SELECT 'year' AS dimension, 1::BIGINT AS member_id, '2019' AS member
UNION ALL
SELECT 'region', row_number() OVER (ORDER BY region NULLS LAST), region
FROM disclosures GROUP BY region
UNION ALL
SELECT 'sector', row_number() OVER (ORDER BY sector NULLS LAST), sector
FROM disclosures GROUP BY sector
