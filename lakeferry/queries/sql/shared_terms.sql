-- Named subqueries that are put in front of every other statement in this folder.
WITH request_terms AS (
    SELECT request_id, run_mode, coalesce(max_entries, 0) AS max_entries,
           list_distinct(list_filter(data_types, lambda name: name <> '')) AS given,
           if(len(given) > 0, given, ['fhv', 'fhvhv', 'green', 'yellow']) AS names,
           coalesce(nullif(from_year, 0), 2009) AS first_year,
           coalesce(nullif(to_year, 0), 2025) AS last_year
    FROM ingest_requests
),
unlimited_catalog AS (
    SELECT request_id, run_mode, max_entries, data_type, year::INT AS year, month::INT AS month,
           row_number() OVER (PARTITION BY request_id ORDER BY data_type, year, month) AS position,
           printf('%s_tripdata_%d-%02d.parquet', data_type, year, month) AS filename,
           data_type || '/' || filename AS rel_path,
           'https://origin.example/trip-data/' || filename AS url
    FROM (SELECT *, unnest(range(1, 13)) AS month
          FROM (SELECT *, unnest(range(first_year, last_year + 1)) AS year
                FROM (SELECT *, unnest(names) AS data_type FROM request_terms)))
),
request_catalog AS (
    SELECT * FROM unlimited_catalog WHERE max_entries = 0 OR position <= max_entries
),
requested AS (
    SELECT data_type, year, month, filename, rel_path, url, count(*) AS requests
    FROM request_catalog GROUP BY ALL
),
files AS (
    SELECT rel_path, octet_length(content) AS size_bytes, sha256(content) AS checksum
    FROM landing_files
),
objects AS (
    SELECT object_key, octet_length(content) AS size_bytes, sha256(content) AS checksum,
           content_type
    FROM store_objects
),
places AS (
    SELECT 'landing' AS place, rel_path AS path, size_bytes, checksum FROM files
    UNION ALL
    SELECT 'store', object_key, size_bytes, checksum FROM objects
),
downloads AS (SELECT DISTINCT ON (url) * FROM landing_ledger ORDER BY url, seq DESC),
uploads AS (
    SELECT DISTINCT ON (rel_path) *, coalesce(object_key, 'data/' || rel_path) AS claimed_key
    FROM publish_ledger ORDER BY rel_path, seq DESC
),
refused_puts AS (SELECT DISTINCT object_key FROM store_faults WHERE refused = 'put'),
-- The names of every partition whose filename occurs at the end of a path, key or url.
named_partitions AS (
    SELECT DISTINCT part.data_type AS data_type, part.year::INT AS year, part.month::INT AS month,
           part.data_type || '/' || part.filename AS rel_path,
           'https://origin.example/trip-data/' || part.filename AS url
    FROM (SELECT regexp_extract(
                     name,
                     '(([^/]+)_tripdata_(\d{4})-(0[1-9]|1[0-2])\.parquet)'
                     || '(?:\.old|\.download\.tmp)?$',
                     ['filename', 'data_type', 'year', 'month']) AS part
          FROM (SELECT rel_path AS name FROM landing_files
                UNION SELECT object_key FROM store_objects
                UNION SELECT url FROM origin_responses
                UNION SELECT url FROM landing_ledger))
    WHERE part.filename <> ''
),
monthly_objects AS (
    SELECT * FROM objects JOIN named_partitions ON object_key = 'data/' || rel_path
),
responses AS (
    SELECT url, from_run, http_status, error_class,
           CASE WHEN http_status = 404 THEN 'missing_file'
                WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
                WHEN error_class IN ('ConnectionError', 'ReadTimeout', 'SSLError',
                                     'ChunkedEncodingError') THEN 'network_error'
                WHEN error_class IS NOT NULL THEN 'unknown' END AS error_type,
           CASE WHEN error_type IN ('missing_file', 'http_error') THEN 'HTTP ' || http_status
                WHEN error_type = 'network_error' THEN error_class
                WHEN error_type = 'unknown' THEN 'Unexpected error: ' || error_class END AS detail,
           if(error_type IS NULL, sha256(coalesce(content, ''::BLOB)), NULL) AS checksum,
           if(error_type IS NULL, coalesce(octet_length(content), 0), NULL) AS size_bytes
    FROM origin_responses
),
-- Each response with the runs in which it applies; a url gives 404 before its first response.
answers AS (
    SELECT *, lead(from_run - 1, 1, 2147483647) OVER (PARTITION BY url ORDER BY from_run) AS to_run
    FROM (SELECT * FROM responses
          UNION ALL BY NAME
          SELECT url, -4294967296 AS from_run, 404 AS http_status,
                 'missing_file' AS error_type, 'HTTP 404' AS detail
          FROM (SELECT url FROM origin_responses UNION SELECT url FROM requested))
),
first_answers AS (SELECT * FROM answers WHERE 1 BETWEEN from_run AND to_run),
first_deliveries AS (
    SELECT rel_path, checksum, size_bytes
    FROM first_answers JOIN named_partitions USING (url) WHERE error_type IS NULL
),
outset AS (
    SELECT p.*, f.checksum AS file_checksum, b.checksum AS old_backup, d.checksum AS recorded,
           m.line IS NOT NULL AS known_missing, u.seq IS NOT NULL AS published,
           CASE WHEN known_missing THEN 'known_missing'
                WHEN d.url IS NOT NULL AND f.rel_path IS NOT NULL THEN 'already_landed'
                WHEN published THEN 'already_published' END AS skip_reason
    FROM requested p
    LEFT JOIN files f ON f.rel_path = p.rel_path
    LEFT JOIN files b ON b.rel_path = p.rel_path || '.old'
    LEFT JOIN downloads d ON d.url = p.url
    LEFT JOIN uploads u ON u.rel_path = p.rel_path
    LEFT JOIN (SELECT DISTINCT line FROM missing_urls) m ON m.line = p.url
),
-- The first ingest run in three variants: incremental, full, and full without a manifest.
first_runs AS (
    SELECT o.*,
           if(skipped_as IS NULL, a.checksum, NULL) AS fetched,
           a.size_bytes AS fetched_bytes,
           coalesce(skipped_as, a.error_type,
                    CASE WHEN file_checksum IS NULL THEN 'new'
                         WHEN file_checksum = a.checksum THEN 'unchanged'
                         ELSE 'replaced' END) AS reason,
           CASE WHEN reason IN ('new', 'replaced') THEN 'downloaded'
                WHEN reason = a.error_type THEN 'failed'
                ELSE 'skipped' END AS status,
           coalesce(fetched, file_checksum) AS final_checksum,
           if(reason = 'replaced', file_checksum, old_backup) AS backup_checksum
    FROM (SELECT *, unnest(['incremental', 'full', 'revisions']) AS run_kind,
                 unnest([skip_reason,
                         if(known_missing, 'known_missing',
                            if(published, 'already_published', NULL)),
                         if(known_missing, 'known_missing', NULL)]) AS skipped_as
          FROM outset) o
    JOIN first_answers a USING (url)
),
first_run AS (SELECT * FROM first_runs WHERE run_kind = 'incremental'),
-- A publish run with the defaults on the landing folder as it is.
default_publish AS (
    SELECT f.*, 'data/' || f.rel_path AS object_key,
           CASE WHEN NOT ends_with(f.rel_path, '.parquet') THEN 'not_selected'
                WHEN u.checksum = f.checksum THEN 'skipped'
                WHEN r.object_key IS NOT NULL THEN 'failed'
                ELSE 'uploaded' END AS status,
           if(status = 'uploaded', f.checksum, o.checksum) AS stored_checksum,
           if(status = 'uploaded', f.checksum, u.checksum) AS ledger_checksum
    FROM files f
    LEFT JOIN uploads u ON u.rel_path = f.rel_path
    LEFT JOIN objects o ON o.object_key = 'data/' || f.rel_path
    LEFT JOIN refused_puts r ON r.object_key = 'data/' || f.rel_path
),
-- The same on the landing folder as the first incremental run leaves it.
synced_publish AS (
    SELECT f.*,
           CASE WHEN u.checksum = f.checksum THEN 'skipped'
                WHEN 'data/' || f.rel_path IN (FROM refused_puts) THEN 'failed'
                ELSE 'uploaded' END AS status
    FROM (SELECT rel_path, fetched_bytes AS size_bytes, fetched AS checksum
          FROM first_run WHERE fetched IS NOT NULL
          UNION ALL
          SELECT * FROM files
          WHERE rel_path NOT IN (SELECT rel_path FROM first_run WHERE fetched IS NOT NULL)) f
    LEFT JOIN uploads u ON u.rel_path = f.rel_path
    WHERE ends_with(f.rel_path, '.parquet')
),
configs AS (
    SELECT *, rtrim(coalesce(key_prefix, 'data'), '/') AS prefix,
           if(prefix = '', '', prefix || '/') AS key_lead
    FROM publish_configs
),
-- An include glob becomes a regular expression, token by token.
included AS (
    SELECT DISTINCT config_id, rel_path
    FROM (SELECT config_id, array_to_string(list_transform(
                     regexp_extract_all(pattern, '(?s)(^|/)\*\*/|\[(![^]]|!]|[^!])[^]]*]|.'),
                     lambda token: CASE
                         WHEN token IN ('**/', '/**/') THEN replace(token, '**/', '([^/]+/)*')
                         WHEN token = '*' THEN '[^/]*'
                         WHEN token = '?' THEN '[^/]'
                         WHEN starts_with(token, '[!') THEN '[^/' || token[3:]
                         WHEN len(token) > 1 THEN token
                         ELSE regexp_escape(token) END), '') AS expression
          FROM (SELECT config_id, unnest(coalesce(include_globs, ['*.parquet'])) AS pattern
                FROM configs)
          WHERE pattern <> '')
    JOIN landing_files ON regexp_matches(rel_path, '(^|/)' || expression || '$')
),
excluded AS (
    SELECT DISTINCT config_id, rel_path
    FROM (SELECT config_id, unnest(list_append(coalesce(exclude_globs, []), '.upload_state.json'))
                     AS pattern
          FROM configs)
    JOIN landing_files ON rel_path GLOB pattern OR split(rel_path, '/')[-1] GLOB pattern
),
selected AS (FROM included EXCEPT FROM excluded),
-- DuckDB's JSON parser also accepts NaN, Infinity and trailing commas.
strict_json AS (
    SELECT text
    FROM (SELECT line AS text FROM error_log UNION SELECT body FROM state_documents)
    WHERE json_valid(text)
      AND NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'),
                             '(?i)nan|inf|,\s*[]}]')
),
log_objects AS (
    SELECT line_id,
           if(line IN (FROM strict_json) AND regexp_matches(line, '^\s*{'), line, NULL) AS doc
    FROM error_log
),
log_members AS (
    SELECT line_id, map_from_entries(list((key, text))) AS member
    FROM (SELECT DISTINCT ON (line_id, m.key) line_id, m.key,
                 if(m.type = 'VARCHAR', m.value ->> '$', NULL) AS text
          FROM log_objects, json_each(doc) m ORDER BY line_id, m.key, m.id DESC)
    GROUP BY line_id
),
log_lines AS (
    SELECT line_id, member['type'] AS error_type, member['url'] AS url, member['detail'] AS detail,
           regexp_extract(
               member['timestamp'],
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?)'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
               ['clock', 'sign', 'hours', 'minutes']) AS stamp,
           try_cast(stamp['clock'] AS TIMESTAMP) - to_minutes(
               if(stamp['sign'] = '-', -1, 1)
               * coalesce(60 * try_cast(stamp['hours'] AS INT)
                          + try_cast(stamp['minutes'] AS INT), 0)) AS logged_at,
           regexp_extract(
               url,
               '^https://origin\.example/trip-data/'
               || '([^/]+)_tripdata_(\d{4})-(0[1-9]|1[0-2])\.parquet$',
               ['data_type', 'year', 'month']) AS part,
           CASE WHEN doc IS NULL THEN 'not_an_object'
                WHEN logged_at IS NULL THEN 'bad_timestamp'
                WHEN coalesce(error_type, '') NOT IN (
                    'missing_file', 'network_error', 'http_error', 'checksum_mismatch',
                    'corrupt_file', 'unknown') THEN 'bad_type'
                WHEN url IS NULL THEN 'bad_url' END AS problem
    FROM log_objects LEFT JOIN log_members USING (line_id)
),
log_records AS (
    SELECT line_id, logged_at, error_type, url, detail, nullif(part.data_type, '') AS data_type,
           try_cast(part.year AS INT) AS year, try_cast(part.month AS INT) AS month
    FROM log_lines WHERE problem IS NULL
),
judged_documents AS (
    SELECT *,
           CASE WHEN file_name NOT IN ('.download_state.json', '.upload_state.json',
                                       '.push_manifest.json', 'known_missing.txt')
                    THEN 'unknown_file'
                WHEN body IS NULL THEN 'unreadable'
                WHEN file_name = 'known_missing.txt' THEN 'ok'
                WHEN body NOT IN (FROM strict_json) THEN 'invalid_json'
                WHEN NOT regexp_matches(body, '^\s*{') THEN 'not_object'
                ELSE 'ok' END AS verdict
    FROM state_documents
),
transfer_events AS (SELECT DISTINCT * FROM transfer_log)
