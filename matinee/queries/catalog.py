"""Queries for loading and auditing the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matinee.jobs.catalog import MovieCatalog
from matinee.jobs.movie_detail import build_movie_detail, import_movie_json
from matinee.plans import audits, catalog, movies
from matinee.queries.inputs import (
    JSON_MOVIES_CTE,
    MOVIES_CTE,
    NOT_BLANK_SQL,
    read_movies,
    read_supplier_movies,
)
from matinee.queries.replay import LandingZone
from matinee.sources.files import read_lines, read_movie_detail
from matinee.sources.scratch import scratch_path
from matinee.sources.tables import read_table


def movie_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the catalogue text files to movie detail JSON, and read it back."""
    detail_path = scratch_path(spark, "movie_detail")
    build_movie_detail(
        spark,
        "movie detail",
        LandingZone(spark, data_dir, "movie_lines").land(),
        detail_path,
    )
    return read_movie_detail(spark, detail_path)


MOVIE_DETAIL_JOB_SQL = (
    f"WITH {MOVIES_CTE} SELECT id, name, actors, movie_type FROM movies"
)


def decode_movie_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all 13 fields of each catalogue line."""
    return movies.decode_movie_fields(read_table(spark, data_dir, "movie_lines"))


DECODE_MOVIE_FIELDS_SQL = f"""
SELECT f[1] AS id, {", ".join(f"f[{i + 1}] AS item_value{i}" for i in range(1, 13))}
FROM (SELECT string_split(line, '_!_') AS f FROM movie_lines WHERE {NOT_BLANK_SQL})
"""


def read_movie_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import third-party movie JSON and return its rows, with quarantined lines flagged as corrupt."""
    detail_path = scratch_path(spark, "movie_detail")
    quarantine_path = scratch_path(spark, "quarantine")
    input_path = LandingZone(spark, data_dir, "movie_json_lines").land()
    import_movie_json(spark, "movie import", input_path, detail_path, quarantine_path)
    imported_df = read_movie_detail(spark, detail_path).withColumn(
        "corrupt", lit(False)
    )
    corrupt_df = read_lines(spark, quarantine_path).select(lit(True).alias("corrupt"))
    return imported_df.unionByName(corrupt_df, allowMissingColumns=True)


READ_MOVIE_JSON_SQL = f"WITH {JSON_MOVIES_CTE} SELECT * FROM json_movies"


def movie_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and upsert later deliveries, keeping the latest row per movie."""
    lines = read_table(spark, data_dir, "movie_lines")
    is_initial_load = col("file_date") == lines.select(F.min("file_date")).scalar()
    table = MovieCatalog(spark, scratch_path(spark, "catalog"))
    table.merge(lines.filter(is_initial_load))
    table.merge(lines.filter(~is_initial_load))
    return table.read()


MOVIE_CATALOG_UPSERT_SQL = f"""
WITH {MOVIES_CTE}
SELECT id, name, actors, movie_type,
       min(file_date) OVER (PARTITION BY id) AS first_date, file_date AS last_date
FROM movies
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date DESC, line DESC) = 1
"""


def movie_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actors and types added or removed between consecutive versions of each movie."""
    return catalog.compute_feature_changes(read_table(spark, data_dir, "movie_lines"))


MOVIE_CATALOG_CHANGES_SQL = f"""
WITH {MOVIES_CTE},
versions AS (
    SELECT *, lag(file_date) OVER w AS previous_date, lead(file_date) OVER w AS next_date
    FROM (SELECT * FROM movies
          QUALIFY row_number() OVER (PARTITION BY id, file_date ORDER BY line DESC) = 1)
    WINDOW w AS (PARTITION BY id ORDER BY file_date)
),
listed AS (
    SELECT *, 'actor' AS kind, unnest(actors) AS feature FROM versions
    UNION ALL SELECT *, 'type', unnest(movie_type) FROM versions
),
newer AS (SELECT id, file_date, kind, feature FROM listed WHERE previous_date IS NOT NULL),
older AS (SELECT id, next_date, kind, feature FROM listed WHERE next_date IS NOT NULL)
SELECT *, 'added' AS change_type FROM (FROM newer EXCEPT FROM older)
UNION ALL SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer)
"""


def movie_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, malformed and incomplete lines and duplicate IDs per catalogue delivery."""
    return audits.audit_catalog(read_table(spark, data_dir, "movie_lines"))


MOVIE_CATALOG_AUDIT_SQL = f"""
WITH {MOVIES_CTE}
SELECT file_date, n_lines, n_lines - count(id) AS n_blank,
       count(*) FILTER (n_fields < 13) AS n_short,
       count(*) FILTER (n_fields > 13) AS n_long,
       count(*) FILTER (actors = [] OR movie_type = []) AS n_empty_list,
       count(*) FILTER (list_contains(actors, '') OR list_contains(movie_type, '')) AS n_empty_element,
       count(id) - count(DISTINCT id) AS n_repeated_id
FROM (SELECT file_date, count(*) AS n_lines FROM movie_lines GROUP BY file_date)
LEFT JOIN movies USING (file_date)
GROUP BY file_date, n_lines
"""


def feature_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of actors and movie types, and map each to its preferred spelling."""
    return catalog.find_spelling_variants(read_movies(spark, data_dir))


FEATURE_SPELLING_VARIANTS_SQL = f"""
WITH {MOVIES_CTE}
SELECT kind, spelling, n_movies,
       first_value(spelling) OVER (alike ORDER BY n_movies DESC, spelling) AS preferred
FROM (SELECT kind, feature AS spelling, count(*) AS n_movies FROM movie_features GROUP BY ALL)
WINDOW alike AS (PARTITION BY kind, nfc_normalize(lower(trim(spelling, ' '))))
QUALIFY count(*) OVER alike > 1
"""


def supplier_catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches in a movie's actors or types between the catalogue and the second supplier."""
    return catalog.find_supplier_conflicts(
        read_movies(spark, data_dir), read_supplier_movies(spark, data_dir)
    )


SUPPLIER_CATALOG_CONFLICTS_SQL = f"""
WITH {MOVIES_CTE}, {JSON_MOVIES_CTE},
supplied AS (
    SELECT id, 'actor' AS kind, unnest(actors) AS feature FROM json_movies
    UNION SELECT id, 'type', unnest(movie_type) FROM json_movies
)
FROM (SELECT *, 'catalog' AS listed_by FROM (FROM movie_features EXCEPT FROM supplied)
      UNION ALL SELECT *, 'supplier' FROM (FROM supplied EXCEPT FROM movie_features))
WHERE feature IS NOT NULL AND id IN (SELECT id FROM movies INTERSECT SELECT id FROM json_movies)
"""
