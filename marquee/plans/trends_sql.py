"""DuckDB SQL equivalents of the trend analyses."""

from marquee.plans.listings_sql import STAGES

GENRE_TRENDS = f"""{STAGES}, titles AS (
    SELECT type, year, genre, title, max(rating) AS rating
    FROM genre_rows WHERE year IS NOT NULL GROUP BY ALL
)
SELECT type, year, genre, count(*) AS title_count, avg(rating) AS avg_rating,
       count(*) / any_value(n) AS share
FROM titles JOIN (SELECT type, year, count(DISTINCT [title]) AS n FROM titles GROUP BY ALL)
    USING (type, year)
GROUP BY type, year, genre
"""

TYPE_TRENDS_ROLLING = f"""{STAGES}, dated AS (
    SELECT * FROM works WHERE year BETWEEN 1880 AND 2100
), calendar AS (
    SELECT type, min(year) AS first_year, unnest(range(min(year), max(year) + 1))::INT AS year
    FROM dated GROUP BY type
)
SELECT c.type, c.year, count(*) FILTER (d.year = c.year) AS count,
       CASE WHEN c.year > first_year
            THEN count(*) FILTER (d.year = c.year) - count(*) FILTER (d.year = c.year - 1)
       END AS count_change,
       count(d.year) AS works_5y, avg(d.rating) AS avg_rating_5y
FROM calendar c LEFT JOIN dated d ON d.type = c.type AND d.year BETWEEN c.year - 4 AND c.year
GROUP BY c.type, c.year, first_year
"""

SERIES_ON_AIR = """
WITH ranges AS (
    SELECT title, TRY_CAST(regexp_extract(year, '([0-9]{4})–([0-9]{4})?', 1) AS INT) AS opens,
           TRY_CAST(regexp_extract(year, '([0-9]{4})–([0-9]{4})?', 2) AS INT) AS closes
    FROM catalogue WHERE title IS NOT NULL
), series AS (
    SELECT opens, CASE WHEN max(closes) < opens THEN opens ELSE max(closes) END AS closes
    FROM ranges WHERE opens IS NOT NULL GROUP BY title, opens
), calendar AS (
    SELECT unnest(range(min(opens), greatest(max(opens), max(closes)) + 1))::INT AS year
    FROM series
)
SELECT year, count(*) FILTER (opens = year) AS started, count(*) FILTER (closes = year) AS ended,
       count(opens) AS on_air
FROM calendar LEFT JOIN series ON year BETWEEN opens AND coalesce(closes, 9999) GROUP BY year
"""

GENRE_PAIRS = f"""{STAGES}, tagged AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS own
    FROM (SELECT DISTINCT title, genre FROM by_genre WHERE title IS NOT NULL)
)
SELECT a.genre AS genre1, b.genre AS genre2, count(*) AS title_count,
       count(*) * (SELECT count(DISTINCT title) FROM tagged) / (a.own * b.own) AS lift
FROM tagged a JOIN tagged b ON a.title = b.title AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.own, b.own
"""
