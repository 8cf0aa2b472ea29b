"""Helpers for passing arbitrarily named input columns through an operator."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, comparing case-insensitively as Spark does."""
    excluded = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded]


def packed(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(column, rows.columns)).alias("row")


def unpack_row(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``outputs``, which replace fields of the same name."""
    names = exclude_names(rows.schema["row"].dataType.names, outputs)
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in outputs.items()),
    )


def document_key() -> Column:
    """Build a join ``key`` that distinguishes documents even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def deterministic_uniform(seed: int, *cols: Column | str) -> Column:
    """Return a pseudo-random number strictly between 0 and 1 that is stable across task retries."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12)
    return (bits + 0.5) / float(1 << 52)
