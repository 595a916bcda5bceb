SELECT codes[1] AS freq, codes[3] AS age, codes[4] AS unit, codes[5] AS geo, year,
    max(accepted) FILTER (codes[2] = 'EMP') AS employment_gap,
    max(accepted) FILTER (codes[2] = 'EMP_PT') AS part_time_gap,
    max(accepted) FILTER (codes[2] = 'EMP_TEMP') AS temporary_gap,
    max(accepted) FILTER (codes[2] = 'UEMP_PT') AS underemployment_gap
FROM ${current_cells}
WHERE len(codes) = 5 AND codes[2] IN ('EMP', 'EMP_PT', 'EMP_TEMP', 'UEMP_PT')
GROUP BY ALL
