"""Batch DuckDB SQL for the expected result of each streaming job after all input has arrived."""

from marquee.jobs.ingest_sql import EXPORT_RECORDS
from marquee.plans.listings_sql import (
    split_genres_sql,
    build_shared_ctes,
    split_words_sql,
)
from marquee.plans.reports_sql import (
    CERTIFICATE_RATINGS,
    CLEAN_TITLES,
    TYPE_TRENDS,
    replace_source_table,
)

_SCRAPES = "(SELECT DISTINCT * FROM scrape_feed)"
_STAGES = build_shared_ctes(_SCRAPES)

STREAM_CSV_FOLDER = replace_source_table(CLEAN_TITLES, f"({EXPORT_RECORDS})")

STREAM_CLEAN_INGEST = f"""{_STAGES}
SELECT scrape_id, scraped_at, received_at > scraped_at + INTERVAL 24 HOURS AS is_late,
       * EXCLUDE (scrape_id, scraped_at, received_at)
FROM listings
"""

STREAM_NEW_WORKS = f"""{_STAGES}
SELECT f.title, f.type, f.year, scraped_at AS first_scraped_at, scrape_id AS first_scrape_id
FROM listings f ANTI JOIN ({CLEAN_TITLES}) c
    ON f.title = c.title AND f.type = c.type AND f.year IS NOT DISTINCT FROM c.year
WHERE f.title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.title, f.type, f.year ORDER BY scraped_at, scrape_id) = 1
"""

STREAM_CERTIFICATE_RATINGS = replace_source_table(CERTIFICATE_RATINGS, _SCRAPES)

STREAM_TYPE_TRENDS = replace_source_table(TYPE_TRENDS, _SCRAPES)

STREAM_TOP_RATED_BY_GENRE = f"""{_STAGES}, latest AS (
    FROM listings WHERE type = 'Movie' AND title IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY scraped_at DESC, scrape_id DESC) = 1
)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY rating DESC, votes DESC, title)::INT AS rank,
       title, rating, votes
FROM (SELECT DISTINCT unnest({split_genres_sql("genre")}) AS genre, title, rating, votes FROM latest)
QUALIFY rank <= 10
"""

STREAM_DAILY_TITLE_WORDS = f"""{_STAGES}, counts AS (
    SELECT scrape_date, word, count(*) AS word_frequency
    FROM (SELECT scraped_at::DATE AS scrape_date, unnest({split_words_sql("title")}) AS word
          FROM listings WHERE received_at <= scraped_at + INTERVAL 24 HOURS)
    GROUP BY ALL
)
SELECT scrape_date,
       row_number() OVER (PARTITION BY scrape_date ORDER BY word_frequency DESC, word)::INT AS rank,
       word, word_frequency
FROM counts QUALIFY rank <= 20
"""

STREAM_HIDDEN_GEMS = f"""{_STAGES}
SELECT scrape_id, scraped_at, title, year, rating, votes,
       if(rating > 8.0 AND votes < 10000, 'entered', 'left') AS change
FROM listings
WHERE type = 'Movie' AND title IS NOT NULL AND rating IS NOT NULL AND votes IS NOT NULL
QUALIFY change <> lag(change, 1, 'left') OVER (
    PARTITION BY title, year ORDER BY scraped_at, scrape_id)
"""

STREAM_COLLABORATIONS = f"""{_STAGES}, joinings AS (
    SELECT title, actor, min(scraped_at) AS joined FROM by_actor GROUP BY ALL
)
SELECT a.actor AS Actor1, b.actor AS Actor2, count(*) AS collaboration_count,
       min(greatest(a.joined, b.joined)) AS first_met
FROM joinings a JOIN joinings b ON a.title = b.title AND a.actor < b.actor GROUP BY ALL
"""

STREAM_TRENDING_WORKS = f"""{_STAGES}, gains AS (
    SELECT scraped_at::DATE - back::INT AS window_start, title, type, year,
           last(votes ORDER BY scraped_at, scrape_id) AS latest,
           first(votes ORDER BY scraped_at, scrape_id) AS earliest
    FROM (SELECT *, unnest(range(7)) AS back FROM listings)
    WHERE title IS NOT NULL AND votes IS NOT NULL
      AND received_at BETWEEN scraped_at AND scraped_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER best)::INT AS rank, title, type, year,
       latest AS votes, latest - earliest AS votes_gained
FROM gains WHERE latest > earliest
WINDOW best AS (PARTITION BY window_start ORDER BY latest - earliest DESC, title, type, year)
QUALIFY rank <= 10
"""
