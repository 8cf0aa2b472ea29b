"""DuckDB SQL that fully recomputes each incrementally maintained table."""

from marquee.plans.listings_sql import (
    DEDUPLICATED_WORKS,
    STAGES,
    split_genres_sql,
    split_names_sql,
    build_shared_ctes,
)
from marquee.plans.ratings_sql import WITH_FEED
from marquee.plans.reports_sql import ACTOR_COLLABORATIONS, replace_source_table

WORK_LINK_COUNTS = f"""{STAGES}
SELECT title, type, year,
       len(list_distinct(flatten(list({split_names_sql("stars")})))) AS people_count,
       len(list_distinct(flatten(list({split_genres_sql("genre")})))) AS genre_count
FROM listings GROUP BY title, type, year
"""

WORKS_UPSERT = f"""{build_shared_ctes("scrape_feed")}, seen AS (
    FROM listings WHERE rating IS NOT NULL AND votes IS NOT NULL
    UNION ALL BY NAME ({DEDUPLICATED_WORKS})
)
SELECT title, type, year, rating, votes, scraped_at,
       CASE WHEN scraped_at IS NULL THEN 'kept'
            WHEN bool_or(scraped_at IS NULL) OVER (PARTITION BY title, type, year) THEN 'updated'
            ELSE 'inserted' END AS status
FROM seen
QUALIFY row_number() OVER (
    PARTITION BY title, type, year ORDER BY scraped_at DESC, scrape_id DESC) = 1
"""

COLLABORATIONS_INCREMENT = f"""
SELECT Actor1, Actor2, coalesce(o.collaboration_count, 0) AS old_count,
       n.collaboration_count AS new_count
FROM ({replace_source_table(ACTOR_COLLABORATIONS, WITH_FEED)}) n
LEFT JOIN ({ACTOR_COLLABORATIONS}) o USING (Actor1, Actor2)
WHERE new_count > old_count
"""

RATING_HISTORY = f"""{build_shared_ctes("scrape_feed")}, readings AS (
    FROM listings WHERE title IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY title, type, year, scraped_at ORDER BY scrape_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY title, type, year ORDER BY scraped_at)
              - row_number() OVER (PARTITION BY title, type, year, rating ORDER BY scraped_at)
              AS island
    FROM readings
)
SELECT title, type, year, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY title, type, year ORDER BY min(scraped_at))
           AS valid_to,
       rating, count(*) AS scrape_count
FROM islands GROUP BY title, type, year, rating, island
"""
