"""Parsing and validation of raw JSON responses from the archive search service."""

import secrets
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    from_json,
    get,
    lit,
    posexplode,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from hustings import schemas
from hustings.operators.sizing import ensure_parallelism

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Keep the last value of a duplicate key, as ``from_json`` does. Write variants without shredding.
VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
}
# Randomized so that it cannot collide with a field in a response body.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"


class ExtraField(NamedTuple):
    """The path (such as ``media.url``) and SQL type of a post field outside the declared schema."""

    path: str
    sql_type: str = "STRING"


def parse_response_items() -> Column:
    """Parse the ``data`` array of ``body``. Null unless the body is a valid JSON object with one."""
    return _parse_strict_json_object(
        f"data ARRAY<STRUCT<{schemas.ARCHIVE_ITEM_SCHEMA}>>"
    )["data"]


def parse_archive_items(
    responses: DataFrame, extra_fields: Mapping[str, ExtraField] | None = None
) -> DataFrame:
    """Parse valid responses into one typed row per post, skipping invalid responses.

    Each entry in ``extra_fields`` adds or replaces a column. The value is null if the field is
    missing or cannot be cast, so extra fields never drop a post. Evaluate with
    ``VARIANT_SETTINGS``, or they are also null for every post in a response with duplicate keys.
    """
    items = (
        _with_extra_fields(parse_response_items(), extra_fields)
        if extra_fields
        else parse_response_items()
    )
    exploded_items = posexplode(items).alias("item_no", "item")
    return (
        ensure_parallelism(responses)
        .select("response_id", "candidate", exploded_items)
        .select("response_id", "item_no", "candidate", "item.*")
        .withColumn("created_utc", floor("created_utc").try_cast("long"))
    )


def parse_items_with_variant(responses: DataFrame) -> DataFrame:
    """Return the rows of :func:`parse_archive_items` with each full post as the variant ``item``.

    Evaluate with ``VARIANT_SETTINGS``, or responses with duplicate keys produce no rows.
    """
    items = posexplode(
        _parse_variant_items(when(parse_response_items().isNotNull(), col("body")))
    )
    return ensure_parallelism(responses).select(
        "response_id", "candidate", items.alias("item_no", "item")
    )


def with_failure_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason``: ``no_body``, ``malformed``, ``no_data``, or null for a valid response."""
    reason = (
        when(coalesce("body", lit("")) == "", "no_body")
        .when(parse_response_items().isNotNull(), None)
        .when(_parse_strict_json_object("data STRING").isNull(), "malformed")
        .otherwise("no_data")
    )
    return ensure_parallelism(responses).withColumn("reason", reason)


def _parse_variant_items(body: Column) -> Column:
    return try_variant_get(try_parse_json(body), "$.data", "array<variant>")


def _with_extra_fields(items: Column, extra_fields: Mapping[str, ExtraField]) -> Column:
    def add_fields(item: Column, variant: Column) -> Column:
        for name, field in extra_fields.items():
            value = try_variant_get(variant, f"$.{field.path}", field.sql_type)
            item = item.withField(f"`{name}`", value)
        return item

    return zip_with(
        items, coalesce(_parse_variant_items(col("body")), array()), add_fields
    )


def _parse_strict_json_object(fields: str) -> Column:
    """Parse the body as a struct of ``fields``. Null unless it is exactly one valid JSON object.

    ``from_json`` stops after the first value and ignores trailing content, such as an appended
    error page. Wrapping the body in an envelope forces it to be parsed in full. A body that closes
    the envelope early cannot reopen it, so the check for the trailing sentinel fails.
    """
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL_FIELD}": ['),
            "body",
            lit(f', {{"{_SENTINEL_FIELD}": true}}]}}'),
        ),
        f"{_SENTINEL_FIELD} ARRAY<STRUCT<{fields}, {_SENTINEL_FIELD} BOOLEAN>>, error STRING",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed[_SENTINEL_FIELD]
        return when(
            parsed["error"].isNull() & get(values, 1)[_SENTINEL_FIELD], get(values, 0)
        )

    # Bind the envelope to a lambda argument so it is parsed once instead of once per reference.
    return transform(array(envelope), unwrap_envelope)[0]
