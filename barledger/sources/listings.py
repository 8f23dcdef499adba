"""Parse repository listings delivered as JSON arrays, one response per row."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from barledger.functions.json_values import (
    json_integer,
    json_string,
    json_time,
    allow_duplicate_keys,
    parse_with_sentinel,
    extract_validated_array,
)
from barledger.schemas import build_schema
from barledger.sources.web import OK


class PayloadField(NamedTuple):
    """A payload key with its target column, parser and optional maximum length."""

    key: str
    column: str
    read: Callable[[Column], Column]
    max_length: int | None = None


PAYLOAD_FIELDS = (
    PayloadField("id", "id", json_integer),
    PayloadField("name", "project_name", json_string, 255),
    PayloadField("html_url", "url", json_string, 500),
    PayloadField("created_at", "created", json_time),
    PayloadField("updated_at", "updated", json_time),
)
PAYLOAD_SCHEMA = build_schema(**{field.key: VariantType() for field in PAYLOAD_FIELDS})

# Sort keys for arrival order; `element` is the 1-based array index.
RECORD_ORDER = ("fetched_at", "response_id", "element")


def explode_listings(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per array element, adding `element` and the JSON `value`.

    A response with no elements yields one row with element 0. `is_listing` distinguishes an empty
    array from a failed response or a body that is not a well-formed array.
    """
    allow_duplicate_keys(responses.sparkSession)
    body = F.col("body")
    # An outer explode avoids an inferred filter, which would make Spark parse each body twice.
    return (
        responses.withColumn(
            "sealed", F.when(F.col("status") == OK, parse_with_sentinel(body))
        )
        .withColumn("values", extract_validated_array(F.col("sealed"), body))
        .withColumn("is_listing", F.col("values").isNotNull())
        .select(*responses.columns, "is_listing", F.posexplode_outer("values"))
        .select(
            *responses.columns,
            "is_listing",
            F.coalesce(F.col("pos") + 1, F.lit(0)).alias("element"),
            F.col("col").alias("value"),
        )
    )


def parse_records(elements_df: DataFrame) -> DataFrame:
    """Add the table columns to `explode_listings` output; missing or invalid values become null."""
    payloads_df = elements_df.withColumn(
        "payload", F.col("value").try_cast(PAYLOAD_SCHEMA)
    )
    return payloads_df.withColumns(
        {
            field.column: field.read(F.col("payload")[field.key])
            for field in PAYLOAD_FIELDS
        }
    )


def flatten_repos(responses: DataFrame) -> DataFrame:
    """Return one row per listed object with an integer ID, even if other fields are invalid."""
    records_df = parse_records(
        explode_listings(responses.filter(F.col("status") == OK))
    )
    columns = [field.column for field in PAYLOAD_FIELDS]
    return records_df.select("owner", *columns, *RECORD_ORDER).filter(
        F.col("id").isNotNull()
    )


def check_repos(responses: DataFrame) -> DataFrame:
    """Validate responses and their elements against the repository table schema.

    Return one row per element, plus one row with element 0 per invalid response. Valid rows have
    a null `reason`. Rejected rows include their first invalid `field` and their `source_text`.
    """
    records_df = parse_records(explode_listings(responses))
    is_response_level = F.col("element") == 0
    error = (
        F.when(~F.col("status").eqNullSafe(OK), _error_struct(None, "bad_status"))
        .when(is_response_level, _error_struct(None, "bad_body"))
        .when(F.col("payload").isNull(), _error_struct(None, "not_object"))
        .otherwise(F.coalesce(*map(_field_error, PAYLOAD_FIELDS)))
    )
    source_text = F.when(is_response_level, F.col("body")).otherwise(F.to_json("value"))
    # The explode blocks predicate pushdown, so a filter on `reason` won't duplicate every check.
    return (
        records_df.filter(~(is_response_level & F.col("is_listing")))
        .withColumn("fault", F.explode(F.array(error)))
        .select(
            "response_id",
            "element",
            "owner",
            *(field.column for field in PAYLOAD_FIELDS),
            "fault.*",
            F.when(F.col("fault").isNotNull(), source_text).alias("source_text"),
        )
    )


def _error_struct(key: str | None, reason: str) -> Column:
    return F.struct(
        F.lit(key).cast("string").alias("field"), F.lit(reason).alias("reason")
    )


def _field_error(field: PayloadField) -> Column:
    raw = F.col("payload")[field.key]
    parsed = F.col(field.column)
    error = F.when(raw.isNull(), _error_struct(field.key, "missing")).when(
        parsed.isNull() & ~F.is_variant_null(raw), _error_struct(field.key, "bad_value")
    )
    if field.max_length is None:
        return error
    return error.when(
        F.length(parsed) > field.max_length, _error_struct(field.key, "too_long")
    )
