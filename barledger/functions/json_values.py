"""Strict JSON parsing using Spark's variant type.

Unlike `from_json`, a variant distinguishes a missing key from a null value and the string "7" from
the number 7, and one invalid element does not affect the others.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barledger.schemas import LONG, TEXT, TIMESTAMP_NTZ

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_NO_LIMIT = str(2**31 - 1)
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_with_sentinel(text: Column) -> Column:
    """Parse `[text, sentinel]` into a variant for `extract_validated_array`.

    Spark's parser ignores trailing content after the first value. The sentinel, a hash of the
    text, is the second element only if the text is exactly one JSON value.
    """
    sentinel = F.xxhash64(text).cast(TEXT)
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.from_json(wrapped, "variant", _JSON_PARSER_OPTIONS)


def extract_validated_array(parsed: Column, text: Column) -> Column:
    """Return the elements of `text` if it is exactly one well-formed array, otherwise null."""
    sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(sentinel_matches, F.try_variant_get(parsed, "$[0]", "array<variant>"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def json_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer. Return null for other values, including 7.0 and "7"."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(LONG))


def json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast(TEXT))


def json_time(value: Column) -> Column:
    """A real time written exactly like 2023-06-01T12:00:00Z as UTC wall time, else null."""
    text = value.try_cast(TEXT)
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))
