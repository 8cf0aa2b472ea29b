"""DuckDB SQL equivalents of the credit and career analyses."""

from marquee.plans.listings_sql import STAGES, split_genres_sql

_ROLES = """
WITH parsed AS (
    SELECT row_number() OVER () AS listing, title, rating,
           list_transform(regexp_extract_all(stars, '(?s)(''[^'']*''|"[^"]*")|[''"].*', 1),
                          lambda e: trim(e[2:-2], ' ,')) AS entries
    FROM catalogue WHERE title IS NOT NULL
), entry_rows AS (
    SELECT listing, title, rating, list_position(entries, '|') AS divider,
           unnest(entries) AS person, generate_subscripts(entries, 1) AS position
    FROM parsed
), roles AS MATERIALIZED (
    SELECT *, if(position < divider, 'director', 'actor') AS role,
           row_number() OVER (PARTITION BY listing, role ORDER BY position) AS billing
    FROM entry_rows WHERE person NOT IN ('', '|', 'Star:', 'Stars:')
)"""

TITLE_CREDITS = f"""{_ROLES}
SELECT title, person, role, min(billing)::INT AS billing, count(DISTINCT listing) AS row_count
FROM roles GROUP BY ALL
"""

DIRECTOR_ACTOR_PAIRS = f"""{_ROLES}
SELECT director, actor, count(*) AS title_count, avg(rating) AS avg_rating
FROM (SELECT d.person AS director, a.person AS actor, d.title, max(d.rating) AS rating
      FROM roles d JOIN roles a USING (listing)
      WHERE d.role = 'director' AND a.role = 'actor' AND d.person <> a.person GROUP BY ALL)
GROUP BY director, actor HAVING count(*) >= 2
"""

ACTOR_CAREERS = f"""{STAGES}
SELECT actor, count(*) AS title_count, min(low) AS first_year, max(high) AS last_year,
       avg(rating) AS avg_rating,
       first(title ORDER BY rating DESC, title) FILTER (rating IS NOT NULL) AS best_title
FROM (SELECT actor, title, min(year) AS low, max(year) AS high, max(rating) AS rating
      FROM by_actor WHERE title IS NOT NULL GROUP BY ALL)
GROUP BY actor
"""

TOP_ACTORS_BY_GENRE = f"""{STAGES}, titles AS (
    SELECT genre, actor, title, max(rating) AS rating
    FROM (SELECT * REPLACE (unnest({split_genres_sql("genre")}) AS genre) FROM by_actor)
    WHERE title IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
), careers AS (
    SELECT genre, actor, count(*) AS title_count, avg(rating) AS avg_rating
    FROM titles GROUP BY ALL HAVING count(*) >= 3
)
SELECT genre,
       row_number() OVER (
           PARTITION BY genre ORDER BY round(avg_rating, 9) DESC, title_count DESC, actor
       )::INT AS rank,
       actor, title_count, avg_rating
FROM careers QUALIFY rank <= 10
"""
