SELECT sector, count(*) AS boards, count(*) FILTER (board_pct >= 40) AS at_quota,
    at_quota / boards AS quota_share,
    avg(management_pct) FILTER (board_pct >= 40 AND management_pct BETWEEN 0 AND 100)
        AS management_at_quota,
    avg(management_pct) FILTER (board_pct < 40 AND management_pct BETWEEN 0 AND 100)
        AS management_below_quota
FROM ${statements}
WHERE board_pct BETWEEN 0 AND 100
GROUP BY sector
