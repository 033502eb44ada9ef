WITH members AS (
    SELECT state_id, data_dir, file_name, m.key AS name, m.id AS place,
           if(m.type = 'OBJECT', m.value, '{}') AS doc
    FROM (SELECT *, if(verdict = 'ok' AND file_name <> 'known_missing.txt', body, '{}') AS text
          FROM judged_documents), json_each(text) m
),
checksum_maps AS (
    SELECT DISTINCT ON (state_id) * FROM members
    WHERE file_name = '.download_state.json' AND name = 'checksums' ORDER BY state_id, place DESC
),
paths AS (
    SELECT DISTINCT ON (state_id, entry_key) state_id, doc,
           if(file_name = '.upload_state.json', 'publish', 'manifest') AS ledger,
           if(ledger = 'publish' AND starts_with(name, data_dir || '/'),
              name[len(data_dir) + 2:], name) AS entry_key
    FROM members WHERE file_name <> '.download_state.json' ORDER BY state_id, entry_key, place DESC
),
path_fields AS (
    SELECT state_id, entry_key, m.key AS field,
           arg_max_null(if(m.type = 'VARCHAR', m.value ->> '$', NULL), m.id) AS text
    FROM paths, json_each(doc) m GROUP BY ALL
)
SELECT state_id, 'landing' AS ledger, m.key AS entry_key, NULL::VARCHAR AS object_key,
       arg_max_null(if(m.type = 'VARCHAR', m.value ->> '$', NULL), m.id) AS checksum
FROM checksum_maps, json_each(doc) m GROUP BY state_id, m.key
UNION ALL
SELECT state_id, ledger, entry_key,
       max(text) FILTER (field = 's3_key'), max(text) FILTER (field = 'checksum')
FROM paths LEFT JOIN path_fields USING (state_id, entry_key) GROUP BY ALL
UNION ALL
SELECT DISTINCT state_id, 'missing', line, NULL, NULL
FROM (SELECT state_id,
             unnest(regexp_split_to_array(regexp_replace(body, '^\s+|\s+$', '', 'g'), '\r\n|\r|\n'))
                 AS line
      FROM state_documents WHERE file_name = 'known_missing.txt')
WHERE starts_with(line, 'http')
