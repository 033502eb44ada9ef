SELECT url, listed IS NOT NULL AS was_listed, coalesce(records, 0) AS logged_404s,
       CASE WHEN url IN (SELECT url FROM first_answers WHERE error_type IS NULL) THEN 'forgotten'
            WHEN was_listed THEN 'kept'
            ELSE 'added' END AS action
FROM (SELECT DISTINCT line AS url, true AS listed FROM missing_urls WHERE starts_with(line, 'http'))
FULL JOIN (SELECT url, count(*) AS records
           FROM log_records WHERE error_type = 'missing_file' GROUP BY url) USING (url)
