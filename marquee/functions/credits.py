"""Parsers for stringified credit lists such as ``['Di Fox', '| ', '  Stars:', 'Bo Kim']``.

*Loose* parsing strips punctuation and splits on commas. It defines the nodes of the
collaboration network: directors are included, apostrophes are removed, and names starting with
``Star`` are dropped along with the cast marker. *Strict* parsing respects quotes and
distinguishes directors from actors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation in a stringified list, and the markers that separate directors from actors.
LIST_PUNCTUATION = r"""[\[\]'"]"""
ROLE_SEPARATOR = "|"
CAST_MARKER_PREFIX = "Star"
CAST_MARKERS = ("Star:", "Stars:")

# Matches a quoted entry. An unclosed quote consumes the rest of the string and captures nothing.
_ENTRY_PATTERN = r"""(?s)(['"])(?:(.*?)\1|.*)"""


def split_raw_credits(stars: Column) -> Column:
    """Strip list punctuation and split on commas, leaving the tokens untrimmed."""
    return F.split(F.regexp_replace(stars, LIST_PUNCTUATION, ""), ",")


def is_loose_name(token: Column) -> Column:
    """Return whether a trimmed token is a name rather than a marker."""
    return (
        (token != "")
        & ~token.contains(ROLE_SEPARATOR)
        & ~token.startswith(CAST_MARKER_PREFIX)
    )


def parse_credit_entries(stars: Column) -> Column:
    """Extract the quoted entries of a credit list, trimming surrounding spaces and commas."""
    quoted = F.regexp_extract_all(stars, F.lit(_ENTRY_PATTERN), 2)
    return F.transform(quoted, lambda entry: F.btrim(entry, F.lit(" ,")))


def extract_directors(credit_entries: Column) -> Column:
    """Return the names before the role separator in billing order, or no names if it is absent."""
    separator_pos = F.array_position(credit_entries, ROLE_SEPARATOR).cast("int")
    return _filter_names(F.slice(credit_entries, F.lit(1), separator_pos))


def extract_actors(credit_entries: Column) -> Column:
    """Return the names after the role separator in billing order, or all names if it is absent."""
    separator_pos = F.array_position(credit_entries, ROLE_SEPARATOR).cast("int")
    return _filter_names(
        F.slice(credit_entries, separator_pos + 1, F.size(credit_entries))
    )


def _filter_names(credit_entries: Column) -> Column:
    return F.filter(
        credit_entries, lambda entry: ~entry.isin("", ROLE_SEPARATOR, *CAST_MARKERS)
    )
