-- For vectors of at most 64 components, compared one by one.
WITH codes AS (
    SELECT vec_id,
           list_sum(list_transform(embedding, lambda value, place:
               if(value > 0 AND NOT isnan(value), 1::HUGEINT << (place - 1), 0)))::UBIGINT AS code
    FROM embeddings
    WHERE len(embedding) > 0
), pairs AS (
    SELECT query.vec_id AS query_id, other.vec_id AS neighbor_id,
           bit_count(xor(query.code, other.code))::INTEGER AS distance
    FROM codes query, codes other
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INTEGER AS rank,
       neighbor_id, distance
FROM pairs
QUALIFY rank <= 10
