"""DuckDB SQL for the row counts and control totals of the report job."""

from marquee.jobs.ingest_sql import CSV_SCAN
from marquee.plans import reports_sql as sql

_OUTPUTS = (
    ("task1_cleaned_data", sql.CLEAN_TITLES, "votes"),
    ("task2_top_rated_by_genre", sql.TOP_RATED_BY_GENRE, "votes"),
    (
        "task3_actor_collaboration_network",
        sql.ACTOR_COLLABORATIONS,
        "collaboration_count",
    ),
    ("task4_hidden_gems", sql.HIDDEN_GEMS, "votes"),
    ("task5_word_frequency", sql.TITLE_WORD_FREQUENCY, "word_frequency"),
    ("task6_genre_diversity", sql.GENRE_RATING_DIVERSITY, "movie_count"),
    ("task7_certification_rating", sql.CERTIFICATE_RATINGS, "movies_certificate_count"),
    ("task8_tv_vs_movies_summary", sql.TYPE_SUMMARY, "total_votes"),
    ("task9_certification_rating", sql.CERTIFICATE_RATINGS, "movies_certificate_count"),
    ("task10_tv_vs_movies_trends", sql.TYPE_TRENDS, "total_votes"),
)


def build_output_summary_sql(source: str) -> str:
    """Build the SQL that summarizes the ten outputs for a raw table or subquery."""
    return "\nUNION ALL\n".join(
        f"""
SELECT '{name}' AS output_name, count(*) AS row_count,
       coalesce(sum({check_column}), 0)::BIGINT AS check_total
FROM ({sql.replace_source_table(report_sql, source)})"""
        for name, report_sql, check_column in _OUTPUTS
    )


REPORT_JOB = (
    f"WITH exported AS MATERIALIZED ({CSV_SCAN}) {build_output_summary_sql('exported')}"
)
