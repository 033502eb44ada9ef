SELECT data_type, files, last_month,
       max(forecast) FILTER (ahead = 1) AS next_month_bytes, sum(forecast) AS next_year_bytes
FROM (SELECT *, greatest(if(files = 1, mean, intercept + slope * (newest + ahead)), 0) AS forecast
      FROM (SELECT data_type, count(*) AS files, max(make_date(year, month, 1)) AS last_month,
                   max(12 * year + month) AS newest, avg(size_bytes) AS mean,
                   regr_slope(size_bytes, 12 * year + month) AS slope,
                   regr_intercept(size_bytes, 12 * year + month) AS intercept,
                   unnest(range(1, 13)) AS ahead
            FROM monthly_objects WHERE size_bytes > 0 GROUP BY data_type))
GROUP BY ALL
