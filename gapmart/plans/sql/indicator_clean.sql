SELECT * FROM (
    SELECT line_no, codes[1] AS freq, codes[2] AS wstatus, codes[3] AS age, codes[4] AS unit, geo,
        'y' || year AS year_column, value
    FROM ${observations}
)
PIVOT (max(value) FOR year_column IN (
    y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016,
    y2017, y2018, y2019, y2020, y2021, y2022, y2023, y2024
))
