WITH numbered AS (
    SELECT *, row_number() OVER by_seq AS position, count(*) OVER (PARTITION BY url) AS total
    FROM (SELECT DISTINCT * FROM landing_ledger WHERE checksum <> '')
    WINDOW by_seq AS (PARTITION BY url ORDER BY seq)
    QUALIFY checksum IS DISTINCT FROM lag(checksum) OVER by_seq
)
SELECT url, row_number() OVER by_seq AS version_no, checksum, seq AS first_seq,
       coalesce(lead(position) OVER by_seq, total + 1) - position AS writes,
       recorded_at AS valid_from, lead(recorded_at) OVER by_seq AS valid_to,
       lead(seq) OVER by_seq IS NULL AS is_latest
FROM numbered WINDOW by_seq AS (PARTITION BY url ORDER BY seq)
