"""Map a feed from its source schema to the event schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.functions.json_objects import parse_fields, get_field_if_valid
from tallyhour.functions.text import parse_digits
from tallyhour.partitions import ORIGINS
from tallyhour.schemas import IDENTIFIER, ORIGIN

_IDENTIFIER_CLASSES = 8
_DEVICE_CLASSES = 2

# Fast path: most props contain only `k`, and a regex match is far cheaper than invoking the JSON parser.
_K_ONLY_PROPS_PATTERN = r'\A\{"k": ?(0|[1-9]\d*)\}\z'


def map_user_feed(feed: DataFrame) -> DataFrame:
    """Map each row of `user_id`, `event_type`, `ts` and JSON `props` to one event.

    The feed has no accounts, devices or origins, so they are derived by modulo: the identifier from
    `user_id` (remainder 0 is anonymous), the device from the integer `k` in `props`, and the origin
    also from `user_id`. Rows with a null `user_id` default to the last origin.
    """
    user_id = F.col("user_id")
    origin = F.get(
        F.lit(list(ORIGINS)), F.pmod(user_id, F.lit(len(ORIGINS))).cast("int")
    )
    regex_k = F.regexp_extract("props", _K_ONLY_PROPS_PATTERN, 1)
    parsed = feed.withColumns(
        {
            "only_k": regex_k,
            "fields": F.when(regex_k == "", parse_fields(F.col("props"), ["k"])),
        }
    )
    k = F.coalesce(get_field_if_valid(F.col("fields"), "k"), "only_k")
    return parsed.select(
        F.nullif(F.pmod(user_id, F.lit(_IDENTIFIER_CLASSES)), F.lit(0)).alias(
            IDENTIFIER
        ),
        F.pmod(parse_digits(k, "int"), F.lit(_DEVICE_CLASSES)).alias("another_id"),
        "event_type",
        F.col("ts").alias("occurred_at"),
        F.col("props").alias("raw"),
        F.coalesce(origin, F.lit(ORIGINS[-1])).alias(ORIGIN),
    )
