"""Column expressions that derive listing attributes from the raw year, certificate and genre."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import MOVIE, TV_SHOW, UNKNOWN

# A series is identified by an en dash (not a hyphen) in its year field or by a TV certificate.
EN_DASH = "–"
TV_CERTIFICATE_PREFIX = "TV"

# Regex for the delimiter between genres.
GENRE_SEPARATOR = r",\s*"

# A hidden gem has a rating above the first threshold and a vote count below the second.
GEM_RATING_THRESHOLD = 8.0
GEM_VOTES_THRESHOLD = 10000

_YEAR_RANGE_PATTERN = "([0-9]{4})" + EN_DASH + "([0-9]{4})?"


def infer_work_type(raw_year: Column, certificate: Column) -> Column:
    """Classify a listing as ``TV Show`` or ``Movie``. Never returns null."""
    is_series = raw_year.contains(EN_DASH) | certificate.startswith(
        TV_CERTIFICATE_PREFIX
    )
    return F.when(is_series, TV_SHOW).otherwise(MOVIE)


def parse_year_range(raw_year: Column) -> tuple[Column, Column]:
    """Parse the start and end years from e.g. ``(2015–2022)``. An open range has a null end."""
    start, end = (
        F.nullif(
            F.regexp_extract(raw_year, _YEAR_RANGE_PATTERN, group), F.lit("")
        ).cast("int")
        for group in (1, 2)
    )
    return start, end


def split_genres(genre: Column) -> Column:
    """Split comma-separated genres and drop ``UNKNOWN``. Duplicate and empty tokens are kept."""
    return F.array_remove(F.split(genre, GENRE_SEPARATOR), UNKNOWN)


def is_hidden_gem(
    rating: Column,
    votes: Column,
    rating_threshold: float = GEM_RATING_THRESHOLD,
    votes_threshold: int = GEM_VOTES_THRESHOLD,
) -> Column:
    """Return whether a listing has a high rating but few votes. Both thresholds are exclusive."""
    return (rating > rating_threshold) & (votes < votes_threshold)
