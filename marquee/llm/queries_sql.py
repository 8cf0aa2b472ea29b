"""DuckDB equivalents of the queries in :mod:`marquee.llm.queries` that can be expressed in SQL."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""
