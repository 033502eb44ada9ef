-- Reads the result of rule_verdicts.sql under that name.
WITH rules AS (
    SELECT unnest(['too_short', 'repeated_passages', 'many_symbols', 'repeated_lines',
                   'mostly_capitals', 'mostly_digits', 'tiny_words', 'huge_words']) AS rule,
           1 << unnest(range(8)) AS rule_bit
)
SELECT rule, rule_bit <= 32 AS in_policy, count(failure_bits) AS failed_docs,
       count(*) FILTER (failure_bits & (63 | rule_bit) = rule_bit) AS decided_docs,
       coalesce(sum(n_words) FILTER (failure_bits & (63 | rule_bit) = rule_bit), 0)::BIGINT
           AS decided_words,
       coalesce(bit_and(failure_bits), 0) AS always_with,
       coalesce(bit_or(failure_bits), 0) AS ever_with
FROM rules LEFT JOIN rule_verdicts ON failure_bits & rule_bit <> 0
GROUP BY rule, rule_bit
