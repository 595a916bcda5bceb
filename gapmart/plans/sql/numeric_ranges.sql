SELECT column_name, min(number) AS min_value, max(number) AS max_value
FROM ${domains}
WHERE table_name = 'disclosures'
GROUP BY column_name
HAVING count(number) > 0 AND count(*) NOT BETWEEN 2 AND 9
