"""Exact self-join of strings within edit distance 1, using deletion neighbourhoods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.pairs import tiled_self_join
from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import materialize

# A task can sort this many deletion variants in about 100 MB without spilling.
_VARIANTS_PER_PARTITION = 2_000_000


def find_one_edit_pairs(
    df: DataFrame, keys: Sequence[str], label_col: str, text_col: str
) -> DataFrame:
    """Find pairs of rows with equal ``keys`` whose texts differ by at most one code point.

    Rows must be unique by ``keys`` and ``label_col``. The result has the keys, the two labels
    in ascending order with suffixes 1 and 2, and their edit ``distance`` (0 or 1).

    Two such texts become equal after deleting at most one code point from each. Rows are joined
    on the hashes of these deletion variants, so the cost scales with the number of near matches,
    regardless of how many texts share their keys or a long prefix.
    """
    df = df.select(
        *keys, F.col(label_col).alias("label"), F.col(text_col).alias("text")
    )
    # Repartition explicitly: AQE cannot anticipate the explode to one row per character.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    df = df.distinct().repartition(num_partitions, *keys, "label")
    df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    total_chars = df.agg(F.sum(F.length("text"))).first()[0] or 0
    delete_pos = F.col("gap")
    variant_text = F.concat(
        F.left("text", delete_pos - 1), F.substr("text", delete_pos + 1)
    )
    # Position 0 deletes nothing. Deleting any character of a repeated run gives the same variant.
    variants = (
        df.withColumn("gap", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .filter(
            (delete_pos < 2)
            | (
                F.substr("text", delete_pos, F.lit(1))
                != F.substr("text", delete_pos - 1, F.lit(1))
            )
        )
        .select("row", F.xxhash64(*keys, variant_text).alias("variant"))
        .repartition(
            max(num_partitions, total_chars // _VARIANTS_PER_PARTITION), "variant"
        )
    )
    # Nearly all variants are unique, so shuffle hashes and join the text back only for duplicates.
    counted = variants.withColumn(
        "count", F.count("*").over(Window.partitionBy("variant"))
    )
    candidates = materialize(
        counted.filter(F.col("count") > 1).join(df, "row").drop("count", "row")
    )
    is_original = F.col("variant") == F.xxhash64(*keys, "text1")

    left_label = f"{label_col}1"
    right_label = f"{label_col}2"
    return (
        tiled_self_join(candidates, [*keys, "variant"])
        .filter(F.col("label1") < F.col("label2"))
        .filter((F.col("text1") != F.col("text2")) | is_original)
        .select(
            *keys,
            F.col("label1").alias(left_label),
            F.col("label2").alias(right_label),
            F.levenshtein("text1", "text2").alias("distance"),
        )
        .filter(F.col("distance") <= 1)
        .distinct()
    )
