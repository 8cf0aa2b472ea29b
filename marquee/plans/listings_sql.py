"""DuckDB SQL equivalents of the cleaned listings and their derived tables."""


def split_genres_sql(column: str) -> str:
    """Return a SQL expression that splits a column into a list of known genres."""
    return rf"list_filter(regexp_split_to_array({column}, ',[\s\x0B]*'), lambda g: g <> 'Unknown')"


def split_words_sql(column: str) -> str:
    """Return a SQL expression that tokenizes a column and removes stop words."""
    return rf"""list_filter(
        list_transform(regexp_split_to_array(lower({column}), '[\s\x0B]+'),
                       lambda t: regexp_replace(t, '[^a-z]', '', 'g')),
        lambda w: w NOT IN ('', 'the', 'a', 'an', 'and', 'or', 'in', 'on', 'at', 'to', 'for',
                            'with', 'is', 'of', 'it'))"""


def split_names_sql(column: str) -> str:
    """Return a SQL expression that splits a column into a list of names using loose parsing."""
    return rf"""list_filter(
        list_transform(string_split(regexp_replace({column}, '[\[\]''"]', '', 'g'), ','),
                       lambda t: trim(t, ' ')),
        lambda n: n <> '' AND NOT contains(n, '|') AND NOT starts_with(n, 'Star'))"""


def build_shared_ctes(source: str = "catalogue") -> str:
    """Build a ``WITH`` clause that defines the shared CTEs over a raw table or subquery."""
    return f"""
WITH listings AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(year, '[0-9]+') AS INT) AS year,
        coalesce(certificate, 'Unknown') AS certificate,
        coalesce(duration, 'Unknown') AS duration,
        coalesce(genre, 'Unknown') AS genre,
        CASE WHEN regexp_full_match(replace(votes, ',', ''), '[0-9]+')
             THEN TRY_CAST(replace(votes, ',', '') AS INT) END AS votes),
        CASE WHEN contains(year, '–') OR starts_with(certificate, 'TV')
             THEN 'TV Show' ELSE 'Movie' END AS type
    FROM {source}
), by_genre AS (
    SELECT * REPLACE (unnest({split_genres_sql("genre")}) AS genre) FROM listings
), genre_rows AS (
    SELECT * FROM by_genre WHERE rating IS NOT NULL
), movies AS (
    SELECT * FROM genre_rows WHERE type = 'Movie'
    QUALIFY row_number() OVER (
        PARTITION BY genre, title
        ORDER BY rating DESC, votes DESC, year, certificate, duration, description, stars) = 1
), works AS (
    SELECT * FROM listings WHERE rating IS NOT NULL AND votes IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY title, type, year
        ORDER BY rating DESC, votes DESC, certificate, duration, genre, description, stars) = 1
), by_actor AS (
    SELECT *, unnest({split_names_sql("stars")}) AS actor FROM listings
), credits AS (
    SELECT DISTINCT title, actor FROM by_actor WHERE title IS NOT NULL
), links AS (
    SELECT a.actor, b.actor AS partner, count(*) AS weight
    FROM credits a JOIN credits b ON a.title = b.title AND a.actor <> b.actor
    GROUP BY ALL
)"""


STAGES = build_shared_ctes()

GENRE_ROWS = f"{STAGES} SELECT * FROM genre_rows"

UNIQUE_MOVIES_PER_GENRE = f"{STAGES} SELECT * FROM movies"

DEDUPLICATED_WORKS = f"{STAGES} SELECT * FROM works"

TITLE_ACTORS = f"{STAGES} SELECT DISTINCT title, actor FROM by_actor"

TITLE_WORDS = f"SELECT title, unnest({split_words_sql('title')}) AS word FROM catalogue"
