SELECT CASE grouping(data_type, year) WHEN 0 THEN 'year' WHEN 1 THEN 'dataset' ELSE 'all' END
           AS level,
       data_type, year, count(*) AS expected,
       count(*) FILTER (state = 'published') AS published,
       count(*) FILTER (state = 'landed') AS landed,
       count(*) FILTER (state = 'known_missing') AS known_missing,
       count(*) FILTER (state = 'pending') AS pending,
       max(first_day) FILTER (state IN ('published', 'landed')) AS latest_month
FROM (SELECT data_type, year, make_date(year, month, 1) AS first_day,
             CASE WHEN published THEN 'published'
                  WHEN file_checksum IS NOT NULL THEN 'landed'
                  WHEN known_missing THEN 'known_missing'
                  ELSE 'pending' END AS state
      FROM outset)
GROUP BY ROLLUP (data_type, year)
