"""DuckDB SQL equivalents of the data quality queries."""

from marquee.plans.listings_sql import STAGES
from marquee.schema import CATALOGUE_SCHEMA

COLUMN_PROFILE = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
       count(DISTINCT {name}) AS distinct_count,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM catalogue GROUP BY {name}))
           AS top_count,
       {"NULL" if name == "rating" else f"max(length({name}))"}::INT AS max_length
FROM catalogue""" for name in CATALOGUE_SCHEMA.names)

CLEANING_LOSSES = """
WITH raw_values AS (
    SELECT 'year' AS column_name, year AS value, regexp_extract(year, '[0-9]+') AS digits
    FROM catalogue
    UNION ALL
    SELECT 'votes', votes, regexp_extract(replace(votes, ',', ''), '^[0-9]+$') FROM catalogue
)
SELECT column_name, if(digits = '', 'no_number', 'overflow') AS reason,
       regexp_replace(value, '[0-9]+', '9', 'g') AS shape,
       count(*) AS row_count, min(value) AS example
FROM raw_values WHERE value IS NOT NULL AND TRY_CAST(digits AS INT) IS NULL GROUP BY ALL
"""

REPEATED_TITLES = f"""{STAGES}
SELECT title, count(*) AS row_count, any_value(distinct_rows) AS distinct_rows,
       count(DISTINCT (type, year)) AS work_count,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM listings
JOIN (SELECT title, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM catalogue) GROUP BY 1)
    USING (title)
GROUP BY title HAVING count(*) > 1
"""

# DuckDB's built-in edit distance counts bytes, so match single edits explicitly on code points.
TITLE_VARIANTS = rf"""{STAGES}, forms AS (
    SELECT DISTINCT year, title,
           trim(regexp_replace(lower(title), '[\s\x0B\xA0]+', ' ', 'g'), ' ') AS plain
    FROM listings WHERE year IS NOT NULL AND length(plain) >= 8
), cuts AS (
    SELECT *, substr(plain, 1, i - 1) || substr(plain, i + 1) AS rest
    FROM (SELECT *, unnest(range(1, length(plain) + 1)) AS i FROM forms)
), near AS (
    SELECT year, a.title AS one, b.title AS other, (a.plain <> b.plain)::INT AS distance
    FROM cuts a JOIN cuts b USING (year, i, rest)
    UNION ALL
    SELECT a.year, a.title, b.title, 1
    FROM cuts a JOIN forms b ON a.year = b.year AND a.rest = b.plain
)
SELECT DISTINCT year, least(one, other) AS title1, greatest(one, other) AS title2, distance
FROM near WHERE one <> other
"""
