SELECT field, sum(women)::BIGINT AS women, sum(men)::BIGINT AS men,
    sum(women) / nullif(sum(women + men), 0) AS women_share
FROM ${national_enrolments}
GROUP BY field
