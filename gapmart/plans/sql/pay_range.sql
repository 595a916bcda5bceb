SELECT sector, min(pay_pct) AS min_pay, max(pay_pct) AS max_pay, count(*) AS statements
FROM ${statements}
WHERE pay_pct IS NOT NULL
GROUP BY sector
