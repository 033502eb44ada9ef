WITH months AS (
    SELECT data_type, make_date(year, month, 1) AS first_day, known_missing,
           published OR file_checksum IS NOT NULL AS held
    FROM outset
),
gaps AS (
    SELECT data_type, min(first_day) AS first_month, max(first_day) AS last_month,
           count(*) AS months, count(*) FILTER (known_missing) AS known_missing_months
    FROM (SELECT *, first_day - to_months(
                        (row_number() OVER (PARTITION BY data_type ORDER BY first_day))::INT) AS gap
          FROM months WHERE NOT held)
    GROUP BY data_type, gap
)
SELECT *,
       EXISTS (FROM months m WHERE m.data_type = g.data_type AND held AND first_day < first_month)
       AND EXISTS (FROM months m
                   WHERE m.data_type = g.data_type AND held AND first_day > last_month) AS interior
FROM gaps g
