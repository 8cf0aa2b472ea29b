"""DuckDB SQL equivalents of the standard reports."""

from marquee.plans.listings_sql import STAGES, build_shared_ctes, split_words_sql


def replace_source_table(sql: str, source: str) -> str:
    """Rewrite the shared CTEs to read from a raw table or subquery other than the catalogue."""
    return sql.replace(STAGES, build_shared_ctes(source))


CLEAN_TITLES = f"{STAGES} SELECT * FROM listings"

TOP_RATED_BY_GENRE = f"""{STAGES}
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY rating DESC, votes DESC, title)::INT AS rank,
       title, rating, votes, year
FROM movies QUALIFY rank <= 10
"""

ACTOR_COLLABORATIONS = f"""{STAGES}
SELECT actor AS Actor1, partner AS Actor2, weight AS collaboration_count
FROM links WHERE actor < partner
"""

HIDDEN_GEMS = f"""{STAGES}
SELECT * FROM listings WHERE type = 'Movie' AND rating > 8.0 AND votes < 10000
"""

TITLE_WORD_FREQUENCY = f"""{STAGES}
SELECT word, count(*) AS word_frequency
FROM (SELECT unnest({split_words_sql("title")}) AS word FROM listings)
GROUP BY word ORDER BY word_frequency DESC, word LIMIT 20
"""

GENRE_RATING_DIVERSITY = f"""{STAGES}
SELECT genre, count(*) AS movie_count, avg(rating) AS avg_rating,
       stddev_samp(rating) AS rating_stddev, min(rating) AS min_rating, max(rating) AS max_rating,
       max(rating) - min(rating) AS rating_range
FROM movies GROUP BY genre HAVING count(*) > 5
"""

CERTIFICATE_RATINGS = f"""{STAGES}
SELECT certificate, count(*) AS movies_certificate_count, avg(rating) AS certificate_avg_rating
FROM listings WHERE rating IS NOT NULL AND certificate <> 'Unknown' GROUP BY certificate
"""

TYPE_SUMMARY = f"""{STAGES}
SELECT type, count(*) AS count, avg(rating) AS avg_rating, stddev_samp(rating) AS stddev_rating,
       avg(votes) AS avg_votes, sum(votes)::BIGINT AS total_votes,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM works GROUP BY type
"""

TYPE_TRENDS = f"""{STAGES}
SELECT type, year, count(*) AS count, avg(rating) AS avg_rating, avg(votes) AS avg_votes,
       sum(votes)::BIGINT AS total_votes
FROM works WHERE year IS NOT NULL GROUP BY type, year
"""
