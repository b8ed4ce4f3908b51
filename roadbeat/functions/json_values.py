"""Strict JSON parsing and lossless serialisation."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from roadbeat.functions import ColumnOrName, as_column

_WHITESPACE = " \t\n\r\f\v"

# Randomly generated so that input data cannot spoof it.
_SENTINEL = uuid.uuid4().hex

# Matches a complete string literal, a bracket or brace, a comma, or a run of other characters.
_TOKEN_PATTERN = r""""(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]++"""


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate JSON key instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace from `text`."""
    return btrim(text, lit(_WHITESPACE))


def parse_with_sentinel(text: ColumnOrName) -> Column:
    """Parse text starting with '{' into the variant `[text, sentinel]`, or return null on failure.

    Spark's parsers stop after the first value, so they accept trailing garbage. The sentinel detects
    this: it is the second array element only if the text was exactly one value.
    """
    text = strip(text)
    return when(
        text.startswith("{"),
        try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]'))),
    )


def is_valid_json_object(parsed: ColumnOrName) -> Column:
    """Check whether the input to `parse_with_sentinel` was exactly one valid JSON object."""
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_SENTINEL)


def get_parsed_field(parsed: ColumnOrName, path: str, data_type: str) -> Column:
    """Extract the field at `path`, e.g. '.city'; null for a missing field, failed cast or invalid object."""
    return when(
        is_valid_json_object(parsed), try_variant_get(parsed, f"$[0]{path}", data_type)
    )


def split_members(members: Column) -> Column:
    """Split the text between the braces of a valid JSON object into top-level members, preserved verbatim."""

    def scan_token(state: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        end = state.end + length(token)
        offsets = when(
            (token == ",") & (state.depth == 0), array_append(state.cuts, end)
        ).otherwise(state.cuts)
        return struct(
            (state.depth + depth_delta).alias("depth"),
            end.alias("end"),
            offsets.alias("cuts"),
        )

    def split_at_offsets(state: Column) -> Column:
        ends = array_append(F.slice(state.cuts, 2, size(state.cuts)), state.end + 1)
        return zip_with(
            state.cuts,
            ends,
            lambda start, end: substr(members, start + 1, end - start - 1),
        )

    initial_state = struct(
        lit(0).alias("depth"), lit(0).alias("end"), array(lit(0)).alias("cuts")
    )
    return aggregate(
        regexp_extract_all(members, lit(_TOKEN_PATTERN), 0),
        initial_state,
        scan_token,
        split_at_offsets,
    )


def string_value(value: ColumnOrName) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", as_column(value).cast("string"))


def json_kind(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    json_types = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = map_from_arrays(
        lit(list(json_types)), lit(list(json_types.values()))
    )
    prefix = substring(schema_of_variant(value), 1, 4)
    return coalesce(try_element_at(type_by_prefix, prefix), lit("number"))


def json_text(value: ColumnOrName) -> Column:
    """Serialise `value` as single-line JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def geojson_feature(alert: Column) -> Column:
    """Convert an alert struct to a GeoJSON point feature. GeoJSON puts the longitude first."""
    coordinates = array(alert["lng"].cast("double"), alert["lat"].cast("double"))
    properties = [
        alert[name].alias(name) for name in ("numofthumbsup", "type", "subtype")
    ]
    return struct(
        lit("Feature").alias("type"),
        struct(lit("Point").alias("type"), coordinates.alias("coordinates")).alias(
            "geometry"
        ),
        struct(*properties).alias("properties"),
    )
