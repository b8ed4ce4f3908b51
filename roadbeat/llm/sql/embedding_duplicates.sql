WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS src, b.vec_id AS dst
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, dst FROM reachable JOIN links ON src = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable
GROUP BY vec_id
