"""DuckDB SQL equivalents of the vocabulary analyses."""

from marquee.plans.listings_sql import STAGES, split_words_sql

GENRE_KEYWORDS = f"""{STAGES}, cells AS (
    FROM (SELECT DISTINCT title, genre FROM by_genre)
    JOIN (SELECT DISTINCT title, unnest({split_words_sql("description")}) AS word FROM listings)
        USING (title)
), scored AS (
    SELECT genre, word, title_count,
           title_count * ln(title_count * (SELECT count(DISTINCT title) FROM cells) / (g * w))
               AS score
    FROM (SELECT genre, word, count(*) AS title_count FROM cells GROUP BY ALL)
    JOIN (SELECT genre, count(DISTINCT title) AS g FROM cells GROUP BY ALL) USING (genre)
    JOIN (SELECT word, count(DISTINCT title) AS w FROM cells GROUP BY ALL) USING (word)
)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(score, 6) DESC, word)::INT AS rank,
       word, title_count, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

TITLE_WORDS_BY_DECADE = f"""{STAGES}, titles AS (
    SELECT *, count(*) OVER (PARTITION BY decade) AS n
    FROM (SELECT DISTINCT year // 10 * 10 AS decade, title FROM listings)
    WHERE decade IS NOT NULL AND title IS NOT NULL
), counts AS (
    SELECT decade, n, word, count(DISTINCT title) AS title_count
    FROM (SELECT *, unnest({split_words_sql("title")}) AS word FROM titles) GROUP BY ALL
)
SELECT decade,
       row_number() OVER (PARTITION BY decade ORDER BY title_count DESC, word)::INT AS rank,
       word, title_count, title_count / n AS share
FROM counts QUALIFY rank <= 20
"""
