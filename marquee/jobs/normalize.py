"""Normalize the flat catalogue into stored tables linked by surrogate keys."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.concurrency import side_by_side
from marquee.operators.joins import null_safe_join
from marquee.plans.listings import explode_actors, explode_genres, read_listings
from marquee.schema import WORK_KEY
from marquee.sources.scratch import new_scratch_path
from marquee.sources.tables import write_table


class ReferentialIntegrityError(RuntimeError):
    """Raised when a link table references a work or person that does not exist."""


@dataclass(frozen=True)
class NormalizedCatalogue:
    """The ``works`` and ``people`` entity tables and the ``credits`` and ``genres`` link tables."""

    works: DataFrame
    people: DataFrame
    credits: DataFrame
    genres: DataFrame

    def check_links(self) -> None:
        """Raise :class:`ReferentialIntegrityError` if a link table has an orphaned foreign key."""

        def find_orphan_keys(
            child_df: DataFrame, parent_df: DataFrame, column: str
        ) -> DataFrame:
            missing = child_df.select(column).distinct().join(parent_df, column, "anti")
            return missing.select(F.lit(column), column)

        work_links = self.credits.select("work_id").union(self.genres.select("work_id"))
        orphan_keys = find_orphan_keys(work_links, self.works, "work_id").union(
            find_orphan_keys(self.credits, self.people, "person_id")
        )
        if example := orphan_keys.first():
            raise ReferentialIntegrityError("no stored row has {} {}".format(*example))

    def overview(self) -> DataFrame:
        """Return each work with its ``people_count`` and ``genre_count``."""
        overview = self.works
        for name, links in (
            ("people_count", self.credits),
            ("genre_count", self.genres),
        ):
            counts = links.groupBy("work_id").agg(F.count("*").alias(name))
            overview = overview.join(counts, "work_id", "left").fillna(0, [name])
        return overview


def normalize(listings: DataFrame, folder: str) -> NormalizedCatalogue:
    """Overwrite the four tables under ``folder`` and check their referential integrity.

    Link tables read their ids from the written entity tables, so a task retry cannot make them
    inconsistent. Ids are not stable across runs.
    """
    spark = listings.sparkSession

    def write_entity_table(df: DataFrame, id_column: str, table_name: str) -> DataFrame:
        entities = df.distinct().select(
            F.monotonically_increasing_id().alias(id_column), "*"
        )
        return write_table(entities, f"{folder}/{table_name}")

    actors = explode_actors(listings).withColumnRenamed("actor", "name")
    works, people = side_by_side(
        spark,
        partial(write_entity_table, listings.select(*WORK_KEY), "work_id", "works"),
        partial(write_entity_table, actors.select("name"), "person_id", "people"),
    )

    def build_work_links(df: DataFrame, column: str) -> DataFrame:
        distinct_df = df.select(*WORK_KEY, column).distinct()
        return null_safe_join(distinct_df, works, WORK_KEY).select("work_id", column)

    credit_links = (
        build_work_links(actors, "name")
        .join(people, "name")
        .select("work_id", "person_id")
    )
    credits, genres = side_by_side(
        spark,
        partial(write_table, credit_links, f"{folder}/credits"),
        partial(
            write_table,
            build_work_links(explode_genres(listings), "genre"),
            f"{folder}/genres",
        ),
    )
    catalogue = NormalizedCatalogue(works, people, credits, genres)
    catalogue.check_links()
    return catalogue


def query_normalized_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tables of works, people, credits and genres, and count each work's links."""
    folder = output_dir or new_scratch_path(spark, "normalized")
    return normalize(read_listings(spark, data_dir), folder).overview()
