WITH components AS (
    SELECT
        vec_id,
        generate_subscripts(embedding, 1) AS place,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(c), false) FOR c IN embedding])
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, sum(q.x * d.x)::BIGINT AS score
    FROM components q JOIN components d ON q.place = d.place AND q.vec_id != d.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY 1, 2
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
