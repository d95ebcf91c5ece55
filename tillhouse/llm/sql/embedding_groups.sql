-- Groups of vectors of one label that are linked by a cosine of 0.98 or more.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, len(embedding) AS dimensions, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other USING (label, dimensions)
    WHERE one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98),
degrees AS (
    SELECT vec_id, count(other_id) AS n_links
    FROM embeddings LEFT JOIN links USING (vec_id) GROUP BY vec_id),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (vec_id))
SELECT vec_id, n_links, min(origin) AS component_id, vec_id = min(origin) AS kept
FROM degrees JOIN reached USING (vec_id)
GROUP BY vec_id, n_links
