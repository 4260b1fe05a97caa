-- Every query against every other vector. A repeated id counts once, with its greatest vector.
WITH vectors AS (
    SELECT vec_id, max(list_transform(embedding, lambda x: floor(64 * x::DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_dot_product(asked.vector, offered.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
