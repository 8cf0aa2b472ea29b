"""Builders for small test tables. All titles, names and malformed values are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.schema import CATALOGUE_SCHEMA, EXPORT_FILES_SCHEMA, SCRAPE_FEED_SCHEMA

HOT_TITLE = "The Daily Hour"

_TITLES = [
    None,
    "",
    "#1 Story",
    "Love, Léon",
    "Love, Le\u0301on",
    "It's Love 2",
    "Sci-Fi Night",
    "sci-fi  night",
    " Sci-Fi\xa0Night",
    "Sci-Fi Nights",
    "Sci-Fi Might",
    "Sci-Fi Nigh\U0001f3ac",
    "Sci-Fi NighＴ",
    'The "Red" Gate',
    "Night\tof\x0bthe Night",
    "夜の物語",
    *(f"Harbor Tale {number}" for number in range(60)),
]
_YEARS = [
    None,
    "",
    "(I)",
    "('19)",
    "(II) (2001)",
    "(2018 Video)",
    "(2015–2022)",
    "(2015–2012)",
    "(2019– )",
    "(2015-2022)",
    "(2015—2022)",
    "(20190101120000)",
    "(2147483647)",
    "(1990)",
    *["(2019)"] * 8,
]
_CERTIFICATES = [
    None,
    None,
    "",
    "Unknown",
    "R",
    "R",
    "PG",
    " PG",
    "12",
    "TV-MA",
    "tv-ma",
    "Unrated",
]
_DURATIONS = [
    None,
    "",
    "0 min",
    "29 min",
    "30 min",
    "1,290 min",
    "1h 39m",
    "99  min",
    "123456 min",
]
_GENRES = [
    None,
    "",
    "Unknown",
    "Drama",
    "Drama",
    "drama",
    "Action, Drama",
    "Action,Drama",
    "Drama, Drama",
    "Action ,\tComedy",
    "Comedy,",
    "Unknown, Comedy",
    "Drama,\xa0Action",
]
_VOTES = [
    None,
    "",
    "N/A",
    "12K",
    "1.234",
    "-5",
    "+7",
    " 12",
    "007",
    "١٢",
    "0",
    "9,999",
    "10,000",
    "1,,2",
    "2,147,483,647",
    "2,147,483,648",
    *map(str, range(100, 3000, 97)),
]
_RATINGS = [
    None,
    None,
    1.0,
    8.0,
    8.1,
    9.123456789,
    10.0,
    *(tenth / 10 for tenth in range(68, 90)),
]
_WORDS = [
    "The",
    "the",
    "night",
    '"river"',
    "it's",
    "road,\nback\\slash",
    "heart",
    "winter",
    "crown",
    "oath",
    "tide",
    "42",
    "«»",
]
_PEOPLE = [
    "Pat O'Neil",
    "Starla Reed",
    "Sam Roe, Jr.",
    "Ann\xa0Lee",
    "\U00020bb7an Yu",
    "Ｋim Bo",
    *(f"Player {number}" for number in range(64)),
]


def make_listing(title, **values):
    """Build a raw catalogue row. Unspecified columns default to null."""
    return {**dict.fromkeys(CATALOGUE_SCHEMA.names), "title": title, **values}


def format_credits(actors, directors=()):
    """Format a credit list to match the scraper's output."""

    def add_separators(names):
        return [f"{name}, " for name in names[:-1]] + list(names[-1:])

    marker = "    Stars:" if len(actors) > 1 else "    Star:"
    prefix = [*add_separators(directors), "| ", marker] if directors else []
    return repr(prefix + add_separators(actors)).replace(r"\xa0", "\xa0")


def make_df(spark, rows, schema=CATALOGUE_SCHEMA):
    """Create a DataFrame from dictionaries or tuples without using Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(rows, schema, path):
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def read_parquet(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_edge_case_listings(count, seed):
    """Generate raw rows with exact duplicates and an all-null row. About a third share a title."""
    rng = random.Random(seed)
    rows = [make_listing(None)]
    while len(rows) < count:
        title = HOT_TITLE if rng.random() < 1 / 3 else rng.choice(_TITLES)
        people_offset = (
            0 if title == HOT_TITLE else rng.randrange(0, len(_PEOPLE) - 8, 6)
        )
        people = rng.choices(
            _PEOPLE[people_offset : people_offset + 8], k=rng.randint(1, 5)
        )
        stars = (
            format_credits(people[1:], people[:1])
            if rng.random() < 0.5
            else format_credits(people)
        )
        row = make_listing(
            title,
            year=rng.choice(_YEARS),
            certificate=rng.choice(_CERTIFICATES),
            duration=rng.choice(_DURATIONS),
            genre=rng.choice(_GENRES),
            rating=rng.choice(_RATINGS),
            description=rng.choice([None, "", " " + " ".join(rng.sample(_WORDS, 4))]),
            stars=rng.choice([None, "", "[]", stars[:-4], *[stars] * 12]),
            votes=rng.choice(_VOTES),
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows


def make_edge_case_scrapes(count, seed):
    """Generate feed rows with tied timestamps, delays around the 24-hour limit and duplicates."""
    rng = random.Random(seed)
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    listings = make_edge_case_listings(count, seed)
    rows = []
    for scrape_id, row in zip(
        rng.sample(range(-count, 2 * count), len(listings)), listings
    ):
        scraped_at = datetime(2025, 3, 8, 20) + timedelta(
            minutes=20 * rng.randrange(40)
        )
        received_at = scraped_at + rng.choice(
            [microsecond, microsecond, microsecond, day, day + microsecond, 6 * day]
        )
        rows.append(
            dict(
                row, scrape_id=scrape_id, scraped_at=scraped_at, received_at=received_at
            )
        )
    return rows + rng.sample(rows, count // 10)


def format_csv(header, records, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *records])
    return buffer.getvalue()


def make_edge_case_exports(seed):
    """Generate CSV exports with varied headers and line endings, and malformed or no records."""
    rng = random.Random(seed)
    columns = CATALOGUE_SCHEMA.names
    headers = [
        columns,
        columns[::-1],
        columns[1:],
        [*columns, "colour"],
        ["Title", "title", "rating"],
    ]
    texts = ["", "\n\r\n", "\ufeff", "title,year"]
    texts.append('"title",votes\n\n"",\n \n#,"1,000"\r\n\r\n,\n""')
    for index, header in enumerate(headers):
        records = []
        for row in make_edge_case_listings(40, seed + index):
            rating = rng.choice(
                [*[row["rating"]] * 8, "7", "N/A", "7,5", "7.5/10", "11", "7."]
            )
            record = [dict(row, rating=rating).get(column) for column in header]
            records.append(
                rng.choice([*[record] * 8, record[:-1], [*record, "surplus"]])
            )
        text = format_csv(header, records, rng.choice(["\n", "\r\n"]))
        texts.append(
            ["\ufeff" + text, text.rstrip("\r\n"), "\n" + text + "\n"][index % 3]
        )
    return [
        {"file_id": 10 * index - 20, "file_name": "same_name.csv", "content": text}
        for index, text in enumerate(texts)
    ]


def write_edge_case_tables(data_dir):
    """Write edge-case versions of all tables to ``data_dir`` and return its path."""
    long_plot = make_listing(
        HOT_TITLE, description="an endless night on the sea " * 10_000 + "finale"
    )
    write_parquet(
        [*make_edge_case_listings(600, 1), long_plot],
        CATALOGUE_SCHEMA,
        data_dir / "catalogue.parquet",
    )
    write_parquet(
        make_edge_case_scrapes(400, 2),
        SCRAPE_FEED_SCHEMA,
        data_dir / "scrape_feed.parquet",
    )
    write_parquet(
        make_edge_case_exports(3),
        EXPORT_FILES_SCHEMA,
        data_dir / "export_files.parquet",
    )

    rng = random.Random(4)

    def sample_column(*values):
        return rng.choices(values, k=300)

    amounts = (None, math.nan, math.inf, -math.inf, -1.5, 0.0, 2.5, 2.5, 7.0, 9.25)
    timestamps = (
        None,
        datetime(1995, 1, 1),
        datetime(1995, 12, 31, 23, 59),
        datetime(1996, 1, 1),
    )
    tables = {
        "lineitem": {
            "l_orderkey": sample_column(*[0] * 20, *range(40)),
            "l_suppkey": sample_column(None, *range(12)),
        },
        "documents": {"doc_id": range(300), "text": sample_column(*_TITLES, *_WORDS)},
        "part": {
            "p_partkey": range(300),
            "p_type": sample_column(None, "", "tin", "TIN"),
            "p_retailprice": sample_column(*amounts),
        },
        "orders": {
            "o_orderstatus": sample_column(None, "F", "O", "o"),
            "o_orderdate": sample_column(*timestamps),
            "o_totalprice": sample_column(*amounts),
        },
        "events": {
            "event_id": sample_column(*range(30)),
            "ts": sample_column(*timestamps),
            "user_id": sample_column(None, *range(40)),
            "event_type": sample_column(None, "view", "View"),
            "value": sample_column(*amounts),
            "props": sample_column(None, "{}"),
        },
    }
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{table_name}.parquet")
    return str(data_dir)
