WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces))
    GROUP BY ALL HAVING count(*) >= 100
),
weakest AS (
    SELECT c.lang, c.words, c.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
),
enclosed AS (
    SELECT lang, words[start:start + size - 1] AS words, f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM (SELECT *, unnest(range(2, len(words))) AS size FROM frequent))
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM (SELECT *, array_to_string(words, ' ') AS phrase FROM weakest) w
WHERE NOT EXISTS (FROM enclosed e WHERE e.lang = w.lang AND e.words = w.words AND e.f >= w.a)
QUALIFY rank <= 2000
