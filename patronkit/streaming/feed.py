"""Read and parse the JSON message feed, and filter it by language and keyword."""

import posixpath
import secrets
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.arrays import bind
from patronkit.functions.numbers import all_of, whole_number
from patronkit.functions.text import contains_any_keyword
from patronkit.sources.tables import SCHEMAS

# Variants preserve a value's JSON type, and a map distinguishes a missing key from a null value.
MESSAGE_SCHEMA = (
    "created_ms: variant, text: variant, lang: string, user: map<string, string>"
)
REQUIRED_USER_KEYS = ("screen_name", "location")
OUTCOMES = ("malformed", "incomplete", "stored", "untracked")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_UNIX_EPOCH = date(1970, 1, 1)
_MILLISECONDS_PER_DAY = 86_400_000


@dataclass(frozen=True)
class Tracking:
    """Filter criteria: a message must be in one of the languages and contain a keyword."""

    keywords: tuple[str, ...]
    languages: tuple[str, ...] = ("en",)


def read_feed(
    spark: SparkSession, source_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``arrival_id, received_at, payload`` from a Parquet directory, file or glob.

    The jobs accept any stream with these columns, so a message broker can replace this source.
    """
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    parent, name = posixpath.split(source_path.rstrip("/"))
    reader = spark.readStream.schema(SCHEMAS["raw_messages"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


def _parse_payload(payload: Column, schema: str) -> Column:
    """Parse a payload, returning null unless it is exactly one complete JSON object.

    ``from_json`` stops after the first value and returns partial results for malformed input. To
    detect both, the payload is wrapped in an array and followed by a sentinel, which truncation or
    trailing content displaces. The array key and sentinel use a random token, so the payload cannot
    forge either. ``schema`` must include ``lang``, the field that holds the sentinel value.
    """
    sentinel = f"seal_{secrets.token_hex()}"
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{sentinel}": ['),
            payload,
            F.lit(f', {{"lang": "{sentinel}"}}]}}'),
        ),
        f"{sentinel} array<struct<{schema}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_payload(parsed: Column) -> Column:
        has_sentinel = (F.size(parsed[sentinel]) == 2) & (
            F.get(parsed[sentinel], 1)["lang"] == sentinel
        )
        return F.when(
            has_sentinel & parsed["damage"].isNull(), F.get(parsed[sentinel], 0)
        )

    return bind(envelope, unwrap_payload)


def _epoch_ms_to_utc_date(epoch_milliseconds: Column) -> Column:
    days = F.floor(epoch_milliseconds / _MILLISECONDS_PER_DAY)
    in_date_range = days.between(
        (date.min - _UNIX_EPOCH).days, (date.max - _UNIX_EPOCH).days
    )
    return F.when(in_date_range, F.date_from_unix_date(days.try_cast("int")))


def _parse_messages(feed_df: DataFrame, tracking_filter: Tracking) -> DataFrame:
    """Add the parsed message fields and the ``is_complete`` and ``is_tracked`` flags."""
    text = F.col("message.text")
    user = F.col("message.user")
    tweet = F.when(F.schema_of_variant(text) == "STRING", text.cast("string"))
    has_user_keys = all_of(F.map_contains_key(user, key) for key in REQUIRED_USER_KEYS)
    matches_language = F.col("message.lang").isin(*tracking_filter.languages)
    created_date = _epoch_ms_to_utc_date(whole_number(F.to_json("message.created_ms")))
    # Wrap in explode so the payload is parsed once, regardless of how many fields are referenced.
    message = F.explode(F.array(_parse_payload(F.col("payload"), MESSAGE_SCHEMA)))
    return feed_df.withColumn("message", message).withColumns(
        {
            "user_location": user["location"],
            "username": user["screen_name"],
            "tweet": tweet,
            "message_day": F.coalesce(created_date, F.col("received_at").cast("date")),
            "is_complete": has_user_keys & tweet.isNotNull(),
            "is_tracked": matches_language
            & contains_any_keyword(tweet, tracking_filter.keywords),
        }
    )


def filter_tracked_messages(feed_df: DataFrame, tracking_filter: Tracking) -> DataFrame:
    """Return the valid messages that match the filter, from a streaming or batch DataFrame.

    Output columns are ``arrival_id, received_at, user_location, username, tweet`` and
    ``message_day``, the UTC creation date, which falls back to the received date.
    """
    return (
        _parse_messages(feed_df, tracking_filter)
        .filter(F.col("is_tracked") & F.col("is_complete"))
        .select(
            "arrival_id",
            "received_at",
            "user_location",
            "username",
            "tweet",
            "message_day",
        )
    )


def with_outcome(feed_df: DataFrame, tracking_filter: Tracking) -> DataFrame:
    """Add ``username`` and ``outcome`` (one of ``OUTCOMES``) to every record.

    A payload is malformed if it is not a single JSON object, and incomplete if it is missing its
    text or a required user key.
    """
    is_json_object = _parse_payload(F.col("payload"), "lang: string").isNotNull()
    outcome = (
        F.when(
            F.col("is_complete"),
            F.when(F.col("is_tracked"), "stored").otherwise("untracked"),
        )
        .when(is_json_object, "incomplete")
        .otherwise("malformed")
    )
    return _parse_messages(feed_df, tracking_filter).select(
        *feed_df.columns, "username", outcome.alias("outcome")
    )
