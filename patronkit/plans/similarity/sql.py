"""DuckDB SQL for exact cosine similarity search."""

EMBEDDING_COSINE_SEARCH = """
    WITH entries AS (
        SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
        FROM embeddings WHERE len(embedding) = 64
    ), usable AS (
        FROM entries
        QUALIFY count(*) FILTER (isfinite(x)) OVER (PARTITION BY vec_id) = 64
            AND bool_or(x <> 0) OVER (PARTITION BY vec_id)
    ), cosines AS (
        SELECT q.vec_id AS query_id, v.vec_id,
               sum(q.x * v.x) / sqrt(sum(q.x * q.x)) / sqrt(sum(v.x * v.x)) AS cosine
        FROM usable q JOIN usable v ON q.place = v.place AND q.vec_id <> v.vec_id
        WHERE q.vec_id = (SELECT min(vec_id) FROM usable)
        GROUP BY q.vec_id, v.vec_id
    )
    SELECT row_number() OVER (ORDER BY round(cosine, 9) DESC, vec_id)::INT AS rank_no, *
    FROM cosines QUALIFY rank_no <= 10
"""
