"""DuckDB SQL equivalents of the rating analyses."""

from marquee.plans.listings_sql import STAGES
from marquee.plans.reports_sql import TOP_RATED_BY_GENRE, replace_source_table

WEIGHTED_TOP_RATED = f"""{STAGES}, scored AS (
    SELECT *, (votes * rating + 10000 * avg(rating) OVER (PARTITION BY type))
              / (votes::BIGINT + 10000) AS score
    FROM works
)
SELECT type,
       row_number() OVER (
           PARTITION BY type ORDER BY round(score, 9) DESC, votes DESC, title, year)::INT AS rank,
       title, year, rating, votes, score
FROM scored QUALIFY rank <= 100
"""

WITH_FEED = "(FROM catalogue UNION ALL BY NAME FROM scrape_feed)"

CHART_CHANGES = f"""
WITH o AS ({TOP_RATED_BY_GENRE}), n AS ({replace_source_table(TOP_RATED_BY_GENRE, WITH_FEED)})
SELECT coalesce(o.genre, n.genre) AS genre, coalesce(o.title, n.title) AS title,
       o.rank AS old_rank, n.rank AS new_rank,
       CASE WHEN o.rank IS NULL THEN 'entered' WHEN n.rank IS NULL THEN 'left'
            WHEN n.rank < o.rank THEN 'up' WHEN n.rank > o.rank THEN 'down'
            ELSE 'same' END AS movement
FROM o FULL JOIN n ON o.genre = n.genre AND o.title IS NOT DISTINCT FROM n.title
"""

HIDDEN_GEMS_BY_GENRE = f"""{STAGES}, kept AS (
    SELECT genre, title, rating, votes FROM genre_rows WHERE type = 'Movie' AND votes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY genre, title ORDER BY rating DESC, votes DESC) = 1
), cutoffs AS (
    SELECT genre, list(rating ORDER BY rating)[(9 * count(*) + 9) // 10] AS rating_cutoff,
           list(votes ORDER BY votes)[(count(*) + 1) // 2] AS votes_cutoff
    FROM kept GROUP BY genre
)
SELECT * FROM kept JOIN cutoffs USING (genre) WHERE rating > rating_cutoff AND votes < votes_cutoff
"""

GENRE_RATING_OUTLIERS = f"""{STAGES}, spreads AS (
    SELECT genre, avg(rating) AS mean, stddev_samp(rating) AS spread
    FROM movies GROUP BY genre HAVING count(*) > 5 AND count(DISTINCT rating) > 1
)
SELECT genre, title, rating, (rating - mean) / spread AS z_score
FROM movies JOIN spreads USING (genre) WHERE abs(round(z_score, 9)) > 2.5
"""

RATING_CUBE = f"""{STAGES}
SELECT grouping(type, certificate, decade)::INT AS level, type, certificate, decade,
       count(*) AS row_count, count(DISTINCT title) AS title_count, avg(rating) AS avg_rating,
       coalesce(sum(votes), 0)::BIGINT AS total_votes
FROM (SELECT *, year // 10 * 10 AS decade FROM listings WHERE rating IS NOT NULL)
GROUP BY CUBE (type, certificate, decade) HAVING count(*) > 0
"""

CERTIFICATE_RATING_QUARTILES = """
SELECT certificate, count(*) AS row_count, quantile_cont(rating, 0.25) AS q1,
       quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3,
       first(rating ORDER BY uses DESC, rating) AS mode_rating
FROM (SELECT *, count(*) OVER (PARTITION BY certificate, rating) AS uses FROM catalogue)
WHERE rating IS NOT NULL AND certificate <> 'Unknown' GROUP BY certificate
"""

RATING_CORRELATIONS = f"""{STAGES}, factors AS (
    SELECT type, rating, 'log_votes' AS factor, log10(votes::DOUBLE + 1) AS x FROM works
    UNION ALL
    SELECT type, rating, 'year', year FROM works WHERE year BETWEEN 1880 AND 2100
)
SELECT type, factor, count(*) AS work_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT rating) > 1
            THEN corr(rating, x) END AS correlation,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(rating, x) END AS slope
FROM factors GROUP BY type, factor
"""

RUNTIME_RATINGS = f"""{STAGES}, timed AS (
    SELECT type, title, rating, replace(duration, ',', '') AS plain,
           regexp_extract_all(plain, '[0-9]+') AS numbers,
           CASE WHEN regexp_full_match(plain, '[0-9]{{1,5}} min') THEN numbers[1]::INT
                WHEN regexp_full_match(plain, '[0-9]{{1,5}}h [0-9]{{1,5}}m')
                THEN 60 * numbers[1]::INT + numbers[2]::INT END AS minutes
    FROM listings WHERE rating IS NOT NULL
)
SELECT type, band, count(*) AS title_count, avg(rating) AS avg_rating
FROM (SELECT type, nullif(minutes, 0) // 30 * 30 AS band, title, max(rating) AS rating
      FROM timed GROUP BY ALL)
GROUP BY type, band
"""

VOTE_CONCENTRATION = f"""{STAGES}, placed AS (
    SELECT type, votes,
           (1 + 100 * (row_number() OVER (PARTITION BY type ORDER BY votes DESC) - 1)
                // count(*) OVER (PARTITION BY type))::INT AS percentile
    FROM works
)
SELECT type, percentile, count(*) AS work_count, min(votes) AS min_votes,
       sum(votes)::BIGINT AS total_votes,
       sum(sum(votes)) OVER (PARTITION BY type ORDER BY percentile)
           / nullif(sum(sum(votes)) OVER (PARTITION BY type), 0) AS cumulative_share
FROM placed GROUP BY type, percentile
"""
