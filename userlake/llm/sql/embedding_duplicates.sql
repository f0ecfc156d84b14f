WITH RECURSIVE usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS tail, b.vec_id AS head
    FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, head FROM reachable JOIN links ON tail = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE tail = vec_id) AS n_links, min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reachable
GROUP BY vec_id
