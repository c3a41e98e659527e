"""Infer field names and types of schemaless JSON using Spark's variant type."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhour.functions.json_objects import SENTINEL_FIELD, add_sentinel_field

# Required while these functions are planned and executed. Duplicate keys then resolve to the last value.
VARIANT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps the prefix of a variant's Spark type name to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "VO": "null",
    "BO": "boolean",
    "ST": "string",
    "AR": "array",
    "OB": "object",
}

# A double represents integers of up to 15 digits exactly, and serializes to at most 17 significant digits.
_EXACT_DIGITS = 15
_DOUBLE_DIGITS = 17


def parse_object_fields(text: Column) -> Column:
    """Return the top-level fields as an array of `(key, value)`; null unless `text` is exactly one strict JSON object.

    The parser ignores trailing content, so a sentinel field is added to detect it, as in `parse_object`.
    """

    def check_and_drop_sentinel(fields: Column) -> Column:
        return F.when(
            F.map_contains_key(fields, SENTINEL_FIELD),
            F.filter(F.map_entries(fields), lambda entry: entry.key != SENTINEL_FIELD),
        )

    return _evaluate_once(
        F.try_parse_json(add_sentinel_field(text)).try_cast("map<string, variant>"),
        check_and_drop_sentinel,
    )


def get_child_entries(value: Column, kind: Column) -> Column:
    """Return an object's fields or an array's elements as an array of `(key, value)`. Array elements get a null key."""

    def to_null_key_entry(item: Column) -> Column:
        return F.struct(F.lit(None).cast("string").alias("key"), item.alias("value"))

    array_entries = F.when(
        kind == "array", F.transform(value.cast("array<variant>"), to_null_key_entry)
    )
    return array_entries.when(
        kind == "object", F.map_entries(value.cast("map<string, variant>"))
    )


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a variant: `null`, `boolean`, `number`, `string`, `array` or `object`."""
    return _spark_to_json_type(F.schema_of_variant(value))


def infer_value_kind(value: Column) -> Column:
    """Return the JSON type, with numbers classified by the precision they require.

    An integer is an `int` if a double represents it exactly, and a `bigint` otherwise. A number with
    too many digits for either a double or a bigint is classified as a `string`.
    """

    def classify(spark_type: Column) -> Column:
        fits_double = value.try_cast("long").between(
            -(10**_EXACT_DIGITS), 10**_EXACT_DIGITS
        )
        digit_count = F.length(
            F.regexp_replace(value.cast("string"), r"^[-0.]+|\.", "")
        )
        return (
            F.when(
                spark_type == "BIGINT", F.when(fits_double, "int").otherwise("bigint")
            )
            .when(
                spark_type.startswith("DECIMAL") & (digit_count > _DOUBLE_DIGITS),
                "string",
            )
            .otherwise(_spark_to_json_type(spark_type))
        )

    return _evaluate_once(F.schema_of_variant(value), classify)


def _spark_to_json_type(spark_type: Column) -> Column:
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(
        F.try_element_at(type_map, F.substring(spark_type, 1, 2)), F.lit("number")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]
