"""Tests for reading exports and writing CSV. All malformed input here is synthetic."""

import bz2
import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.schema import CATALOGUE_SCHEMA
from marquee.session import overridden
from marquee.sources import exports
from marquee.sources.csv_files import read_csv, read_written_csv, write_csv
from tests import samples
from tests.comparison import assert_same_rows, collect_rows
from tests.task_log import logged_tasks

EDGE_CASE_TEXTS = [
    'a "quoted" word',
    '"',
    '""',
    'ends in "',
    '",',
    "back\\slash\\",
    '\\"',
    "#hash",
    "  spaces  ",
    " ",
    "\t",
    "two\nlines",
    "\n",
    '\n"\n\n,\n',
    "nul\0byte",
    "\ufeffmark",
    "\u2028",
    "\U0001f3ac",
    "null",
    "x" * 50_000 + '"' * 20_000,
]

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
}
COMPRESSORS = {"csv": bytes, "csv.gz": gzip.compress, "csv.bz2": bz2.compress}


def parse_with_stdlib(text):
    """Return each record's field count and catalogue fields, parsed with the csv module."""
    records = filter(
        None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    )
    header = next(records, [])
    return [
        (
            len(fields),
            *(
                dict(zip(header, fields)).get(name) or None
                for name in CATALOGUE_SCHEMA.names
            ),
        )
        for fields in records
    ]


@pytest.mark.parametrize("whole_file_bytes", [exports.MAX_WHOLE_FILE_BYTES, 3000, 0])
def test_export_parsing_matches_stdlib_csv(spark, tmp_path, whole_file_bytes):
    edge_case_rows = [[text, "crlf\r\ninside\r", text] for text in EDGE_CASE_TEXTS[:-1]]
    edge_case_rows.append(["spans blocks", 'many "short" lines\n' * 400, "1"])
    texts = [file["content"] for file in samples.make_edge_case_exports(5)]
    texts += [
        samples.format_csv(["title", "stars", "votes"], edge_case_rows, eol)
        for eol in ("\n", "\r\n")
    ]
    texts.append('title,votes\n5" disk,1\n' + '"a, b",2\nplain,3\n' * 300)
    expected = [row for text in texts for row in parse_with_stdlib(text)]
    # The standard library would parse everything after an unclosed quote as one field.
    texts.append('title\n"open\n' + "after\n" * 900)
    expected += parse_with_stdlib(texts[-1].replace('"open', '"""open"'))
    for index, text in enumerate(texts):
        for extension, compress in COMPRESSORS.items():
            (tmp_path / f"{index}.{extension}").write_bytes(compress(text.encode()))

    with overridden(spark, SMALL_SPLIT_SETTINGS):
        records_df = exports.read_records(spark, [str(tmp_path)], whole_file_bytes)
        actual = collect_rows(
            exports.map_fields_by_header(records_df).select(
                "field_count", *CATALOGUE_SCHEMA.names
            )
        )
    assert_same_rows(actual, expected * len(COMPRESSORS))


@pytest.mark.parametrize("max_breaks", [3, 400])
def test_whole_file_and_block_reads_match_on_random_quoting(
    spark, tmp_path, max_breaks
):
    rng = random.Random(max_breaks)
    fragments = ['"', ',"', '\n"', '""', ",", "\n", "\r\n", "\r", "some text"]
    for index, quote_weight in enumerate([1, 0.3, 0.1, 0.01, 0.003, 0.001]):
        text = "".join(rng.choices(fragments, [quote_weight] * 3 + [1] * 6, k=6000))
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    with overridden(spark, SMALL_SPLIT_SETTINGS):
        whole_file_records, block_records = (
            collect_rows(exports.read_records(spark, [str(tmp_path)], size, max_breaks))
            for size in (exports.MAX_WHOLE_FILE_BYTES, 0)
        )
    assert len(whole_file_records) > 2000
    assert_same_rows(block_records, whole_file_records)


def test_small_compressed_files_are_scanned_once_and_share_partitions(spark, tmp_path):
    export_dir = tmp_path / "exports"
    files_per_codec = 50
    records_per_file = 40
    export_dir.mkdir()
    for index in range(files_per_codec):
        for extension in ("csv.gz", "csv.bz2"):
            content = b"title,votes\n" + b"One,1\n" * records_per_file
            (export_dir / f"{index}.{extension}").write_bytes(
                COMPRESSORS[extension](content)
            )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        with logged_tasks(spark, tmp_path) as log:
            raw_df = exports.read_exports(spark, str(export_dir))
            assert collect_rows(raw_df.select("title", "votes")) == [("One", "1")] * (
                2 * files_per_codec * records_per_file
            )
        assert log.scanned < 1.1 * 2 * files_per_codec * records_per_file
        assert raw_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("max_breaks", [3, 400])
def test_single_pass_and_block_reads_match_on_malformed_files(
    spark, tmp_path, max_breaks
):
    rng = random.Random(max_breaks)
    fragments = [
        b'"',
        b',"',
        b'\n"',
        b'""',
        b",",
        b"\n",
        b"\r\n",
        b"\r",
        b"\xff",
        b"some text",
    ]
    contents = [
        b"",
        b"\n\r\n",
        b"title",
        b"\r\n\ntitle\r\nA\r\nA\r\n\r",
        b'\xef\xbb\xbf"a\nb",\n,',
    ]
    contents += [b"".join(rng.choices(fragments, k=2000)) for _ in range(4)]
    for index, content in enumerate(contents):
        for extension, compress in COMPRESSORS.items():
            (tmp_path / f"{index}.{extension}").write_bytes(compress(content))
    by_extension = {extension: [] for extension in COMPRESSORS}
    records_df = exports.read_records(spark, [str(tmp_path)], 0, max_breaks)
    for path, header, record in records_df.collect():
        index, extension = Path(path).name.split(".", 1)
        by_extension[extension].append((index, repr(header), record))
    assert len(by_extension["csv"]) > 500
    assert (
        sorted(by_extension["csv.gz"])
        == sorted(by_extension["csv.bz2"])
        == sorted(by_extension["csv"])
    )


def test_read_exports_handles_large_fields_and_unbalanced_quotes(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        samples.format_csv(["title"], [EDGE_CASE_TEXTS[-1:]]) + '5" disk\n"open\nlast'
    )
    titles = [row.title for row in exports.read_exports(spark, str(path)).collect()]
    assert titles == [EDGE_CASE_TEXTS[-1], '5" disk', '"open', "last"]


def test_read_exports_infers_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("title,votes,rating\nOne,12,7.5\n")
    (tmp_path / "b.csv").write_text("rating,title,votes\n8,Two,34\n")
    inferred_df = exports.read_exports(spark, str(tmp_path), infer_types=True)
    assert inferred_df.columns == CATALOGUE_SCHEMA.names
    assert sorted(collect_rows(inferred_df.select("title", "rating", "votes"))) == [
        ("One", 7.5, 12),
        ("Two", 8.0, 34),
    ]


def test_file_id_is_parsed_from_directory_or_file_name(spark):
    paths = [
        "/in/file_id=-7/part-3.txt",
        "/in/2025/listings_0042.csv",
        "/in/2025/listings.csv",
    ]
    paths_df = samples.make_df(spark, zip(paths), "path string")
    assert collect_rows(paths_df.select(exports.file_id(F.col("path")))) == [
        (-7,),
        (42,),
        (None,),
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_values(spark, tmp_path, single_file):
    rows = samples.make_edge_case_listings(100, 6)
    rows += [
        samples.make_listing(text, description=text, votes=text)
        for text in EDGE_CASE_TEXTS
    ]
    output_dir = str(tmp_path / "out")
    write_csv(
        samples.make_df(spark, [samples.make_listing("From an earlier output")]),
        output_dir,
    )
    write_csv(samples.make_df(spark, rows).repartition(3), output_dir, single_file)

    expected = [
        tuple(None if value == "" else value for value in row.values()) for row in rows
    ]
    assert_same_rows(
        collect_rows(read_csv(spark, output_dir, CATALOGUE_SCHEMA)), expected
    )
    assert_same_rows(collect_rows(exports.read_exports(spark, output_dir)), expected)
    assert len(list(Path(output_dir).glob("*.csv"))) == (1 if single_file else 3)


def test_read_written_csv_preserves_carriage_returns(spark, tmp_path):
    rows = [(text, text) for text in ("a\rb", "c\r\nd", "\r", *EDGE_CASE_TEXTS)]
    df = samples.make_df(spark, rows, "one string, other string")
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(read_written_csv(spark, str(tmp_path / "out"), df.schema)), rows
    )


def test_single_file_output_preserves_sort_order(spark, tmp_path):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_csv(
            spark.range(1000).sort(F.desc("id")),
            str(tmp_path / "out"),
            single_file=True,
        )
    (path,) = (tmp_path / "out").glob("*.csv")
    assert path.read_text().split() == ["id", *map(str, range(999, -1, -1))]
