"""DuckDB SQL queries that parse and validate the archived CSV exports."""

from marquee.schema import CATALOGUE_SCHEMA

_BOUND_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in CATALOGUE_SCHEMA.names
)

_RECORDS = rf"""
WITH texts AS (
    SELECT file_id,
           list_filter(
               list_transform(
                   regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''),
                                      '(?:"[^"]*"|[^"\n])+'),
                   lambda line: regexp_replace(line, '\r$', '')),
               lambda line: line <> '') AS lines
    FROM export_files
), grids AS (
    SELECT file_id,
           list_transform(lines, lambda line: list_transform(
               regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
               lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))) AS grid
    FROM texts
), records AS (
    SELECT file_id, len(fields) = len(header) AS is_aligned, {_BOUND_FIELDS}
    FROM (SELECT file_id, grid[1] AS header, unnest(grid[2:]) AS fields FROM grids)
), typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(rating, '[0-9]+(\.[0-9]+)?') THEN rating::DOUBLE END AS rating),
        rating AS raw_rating
    FROM records
)"""

EXPORT_RECORDS = f"{_RECORDS} SELECT * EXCLUDE (is_aligned, raw_rating) FROM typed"

CSV_SCAN = f"SELECT * EXCLUDE (file_id) FROM ({EXPORT_RECORDS})"

CSV_INGEST_VALIDATED = f"""{_RECORDS}, judged AS (
    SELECT file_id,
           CASE WHEN NOT is_aligned THEN 'wrong_width'
                WHEN raw_rating IS NOT NULL AND coalesce(rating, 0) NOT BETWEEN 1 AND 10
                THEN 'bad_rating'
                WHEN title IS NULL THEN 'no_title' ELSE 'accepted' END AS verdict
    FROM typed
)
SELECT file_id,
       (9 - len(list_intersect(coalesce(grid[1], []), {CATALOGUE_SCHEMA.names})))::INT AS missing_columns,
       count(verdict) AS records,
       count(*) FILTER (verdict = 'wrong_width') AS wrong_width,
       count(*) FILTER (verdict = 'bad_rating') AS bad_rating,
       count(*) FILTER (verdict = 'no_title') AS no_title,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM grids LEFT JOIN judged USING (file_id) GROUP BY 1, 2
"""
