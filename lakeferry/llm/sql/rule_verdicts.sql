WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
           ) AS passage
    FROM words
    QUALIFY place + 7 <= n_words
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM repeated, range(8) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(body, '[0-9]')) AS n_digits,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *,
           (n_words < 20)::BIGINT
           + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
           + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
           + 8 * (100 * n_dup_lines > 50 * n_lines)::BIGINT
           + 16 * (100 * n_capitals > 50 * word_chars)::BIGINT
           + 32 * (100 * n_digits > 50 * word_chars)::BIGINT
           + 64 * (word_chars < 2 * n_words)::BIGINT
           + 128 * (word_chars > 20 * n_words)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       (failure_bits & 3) != 0 AS base_failed, (failure_bits & 63) = 0 AS kept,
       failure_bits, 2 AS policy_version
FROM ledger
