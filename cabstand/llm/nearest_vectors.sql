-- The five highest integer inner products of each embedding whose id is divisible by 50.
WITH weights AS (
    SELECT
        vec_id,
        generate_subscripts(embedding, 1) AS term,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))
),
scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, sum(asking.weight * offered.weight) AS score
    FROM weights AS asking
    JOIN weights AS offered ON asking.term = offered.term AND asking.vec_id != offered.vec_id
    WHERE asking.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
