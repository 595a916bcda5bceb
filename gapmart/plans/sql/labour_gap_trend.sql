SELECT series_key, count(*)::INTEGER AS points, min(year) AS first_year, max(year) AS last_year,
    arg_min(published, year) AS first_gap, arg_max(published, year) AS last_gap,
    regr_slope(published, year) AS slope,
    ['closing', 'steady', 'widening'][sign(abs(last_gap) - abs(first_gap)) + 2] AS direction
FROM ${current_cells}
WHERE series_key IS NOT NULL AND published IS NOT NULL
GROUP BY series_key
HAVING points >= 2
