-- The cosines of all pairs. A repeated id counts once, with its greatest usable vector.
WITH RECURSIVE vectors AS (
    SELECT vec_id, max(embedding)::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    GROUP BY vec_id
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM vectors AS a JOIN vectors AS b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings WHERE vec_id IS NOT NULL
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
