"""Parse catalogue lines into movies and extract their features (actors and types)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    struct,
)

from matinee.functions.delimited import is_blank, split_fields, split_list
from matinee.functions.payloads import (
    STRING,
    STRING_ARRAY,
    STRING_OR_INTEGER,
    with_json_members,
)

# Layout of a catalogue line: the field count and the positions of the fields in use.
N_FIELDS = 13
ID_FIELD = 0
NAME_FIELD = 2
ACTORS_FIELD = 5
TYPES_FIELD = 6

MOVIE_COLUMNS = ["id", "name", "actors", "movie_type"]
FEATURE_COLUMNS = ["kind", "feature"]
ACTOR = "actor"
TYPE = "type"


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop rows whose `line` is empty or contains only spaces and tabs."""
    return lines.filter(~is_blank(col("line")))


def decode_movie_fields(lines: DataFrame) -> DataFrame:
    """Split each non-blank line into 13 string columns. Missing trailing fields are null."""
    column_names = ["id", *(f"item_value{position}" for position in range(1, N_FIELDS))]
    fields = drop_blank_lines(lines).select(split_fields(col("line")).alias("fields"))
    return fields.select(
        *[get("fields", i).alias(name) for i, name in enumerate(column_names)]
    )


def extract_movie_columns(fields: Column) -> list[Column]:
    """Extract the id, name, actors and movie_type columns from a line's field array."""
    return [
        get(fields, ID_FIELD).alias("id"),
        get(fields, NAME_FIELD).alias("name"),
        split_list(get(fields, ACTORS_FIELD)).alias("actors"),
        split_list(get(fields, TYPES_FIELD)).alias("movie_type"),
    ]


def decode_movies(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank line into a movie row, appending the input columns listed in `keep`."""
    fields = drop_blank_lines(lines).withColumn("fields", split_fields(col("line")))
    return fields.select(*extract_movie_columns(col("fields")), *keep)


def decode_movie_json(lines: DataFrame) -> DataFrame:
    """Parse each non-blank JSON line into a movie row, with a `corrupt` flag and the raw `line`."""
    field_types = {
        "id": STRING_OR_INTEGER,
        "name": STRING,
        "actors": STRING_ARRAY,
        "movie_type": STRING_ARRAY,
    }
    return with_json_members(drop_blank_lines(lines), "line", field_types).select(
        *MOVIE_COLUMNS, (~col("is_object")).alias("corrupt"), "line"
    )


def is_complete() -> Column:
    """Check that a movie row has both actors and types. Only complete rows produce fact rows."""
    return (array_size("actors") > 0) & (array_size("movie_type") > 0)


def stack_feature_lists() -> Column:
    """Return a generator column that unpivots the actor and type arrays into (kind, features, n_opposite)."""
    feature_specs = [(ACTOR, "actors", "movie_type"), (TYPE, "movie_type", "actors")]
    structs = [
        struct(
            lit(kind).alias("kind"),
            col(feature_column).alias("features"),
            array_size(opposite_column).alias("n_opposite"),
        )
        for kind, feature_column, opposite_column in feature_specs
    ]
    return inline(array(*structs))


def extract_movie_features(movies: DataFrame) -> DataFrame:
    """Return distinct (item_id, kind, feature), with the number of fact rows one action produces for each.

    The two arrays are exploded independently rather than cross joined, so a line produces
    actors + types rows instead of actors * types.
    """
    return (
        movies.select(col("id").alias("item_id"), stack_feature_lists())
        .select("item_id", "kind", "n_opposite", explode("features").alias("feature"))
        .groupBy("item_id", *FEATURE_COLUMNS)
        .agg(F.sum("n_opposite").alias("facts_per_action"))
    )


def feature_key() -> Column:
    """Build a `kind:feature` key, so that an actor and a type with the same name never collide."""
    return concat("kind", lit(":"), "feature")


def explode_distinct_elements(
    movies: DataFrame, array_column: str, output_column: str
) -> DataFrame:
    """Explode `array_column` into distinct (item_id, `output_column`) rows, dropping null and empty elements."""
    elements = movies.select(
        col("id").alias("item_id"), explode_outer(array_column).alias(output_column)
    )
    return elements.filter(col(output_column) != "").distinct()
