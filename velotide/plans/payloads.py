"""Transformations shared by all three feeds: deduplicate payloads, decode them, and explode their item arrays."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import LOCAL_ZONE, epoch_to_local, is_valid_epoch
from velotide.functions.documents import parse_json_payload, strict_cast_variant
from velotide.operators.conform import Check, apply_checks
from velotide.operators.crowds import broadcast_if_small
from velotide.schemas import Feed
from velotide.session import allow_duplicate_json_keys, checkpoint

# Payload-level rejection reasons: a missing body, malformed JSON, or JSON without the feed's item array.
PAYLOAD_CHECKS = tuple(
    Check(fault, "body", f"fault = '{fault}'")
    for fault in ("no_body", "not_json", "no_list")
)


def distinct_payloads(
    deliveries: DataFrame, feed: Feed, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Deduplicate by payload id, adding a `deliveries` count and the local fetch time as `created_at`."""
    envelope_aggs = (
        F.expr(f"first({name}) AS {name}")
        for name in feed.envelope
        if name != feed.payload_id
    )
    payloads = deliveries.groupBy(feed.payload_id).agg(
        *envelope_aggs, F.expr("count(*) AS deliveries")
    )
    return payloads.withColumn("created_at", epoch_to_local("fetched_at", zone))


def deduplicate_new_deliveries(
    deliveries: DataFrame, loaded: DataFrame, feed: Feed, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Deduplicate like `distinct_payloads`, excluding ids in `loaded`, without sorting or shuffling the bodies.

    `deliveries` must be materialized, with a unique `row` and a source `file` per record. The oldest file's copy is kept.
    Duplicates are identified from these narrow columns alone and filtered out on read.
    """
    first_row = F.expr(
        "min_by(row, struct(file.modified, file.path, row)) AS first_row"
    )
    counts = deliveries.groupBy(feed.payload_id).agg(
        F.count("*").alias("deliveries"), first_row
    )
    loaded_ids = loaded.selectExpr(feed.payload_id, "true AS known")
    duplicates = counts.join(loaded_ids, feed.payload_id, "left").filter(
        "deliveries > 1 OR known"
    )
    duplicates = broadcast_if_small(checkpoint(duplicates))
    deduplicated = deliveries.join(duplicates, feed.payload_id, "left").filter(
        "known IS NULL AND coalesce(first_row, row) = row"
    )
    delivery_count = F.expr("coalesce(deliveries, 1) AS deliveries")
    return deduplicated.select(
        *feed.envelope,
        "file",
        delivery_count,
        epoch_to_local("fetched_at", zone).alias("created_at"),
    )


def _with_fields(df: DataFrame, struct_expr: str) -> DataFrame:
    """Add the struct's fields as columns. The generator blocks predicate pushdown, so filters won't recompute them."""
    return df.selectExpr("*", f"inline(array({struct_expr}))")


def decode_payloads(
    payloads: DataFrame, feed: Feed, item_type: str = "boolean"
) -> DataFrame:
    """Parse each payload's array into `items`, or set `fault` on failure. Only unreadable payloads keep their `body`.

    The default `item_type` matches no JSON object, so it preserves the array length without decoding the elements.
    """
    allow_duplicate_json_keys(payloads.sparkSession)
    return _with_fields(
        payloads, parse_json_payload("body", feed.list_path, f"array<{item_type}>")
    ).selectExpr(
        "* EXCEPT (body, fault, value)",
        "IF(value IS NULL, body, NULL) AS body",
        "IF(value IS NULL, coalesce(fault, 'no_list'), NULL) AS fault",
        "value AS items",
    )


def explode_items(decoded: DataFrame) -> DataFrame:
    """Return one row per array element (`pos`, `item`), plus one with a null `pos` per unreadable payload."""
    items = decoded.selectExpr(
        "* EXCEPT (items)", "posexplode_outer(items) AS (pos, item)"
    )
    return items.filter("pos IS NOT NULL OR fault IS NOT NULL")


def element_type(fields: Iterable[tuple[str, str]]) -> str:
    """Build the element schema from (field, type) pairs. Non-string fields stay variants until `cast_items`."""
    return f"struct<{', '.join(name + (': string' if data_type == 'string' else ': variant') for name, data_type in fields)}>"


def cast_items(items: DataFrame, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add a typed column for each (field, type) of `item`; null where the field is missing or has the wrong type."""
    columns = (
        (
            f"item.{field} AS {name}"
            if data_type == "string"
            else f"{strict_cast_variant(f'item.{field}', data_type)} AS {name}"
        )
        for name, (field, data_type) in fields.items()
    )
    return _with_fields(items, f"struct({', '.join(columns)})")


def check_items(items: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Validate items. Unreadable payloads and invalid elements get a rejection `reason` and their text as `content`."""
    return apply_checks(items, (*PAYLOAD_CHECKS, *checks)).selectExpr(
        "* EXCEPT (body, fault, item)",
        "IF(reason IS NULL, NULL, coalesce(body, to_json(item))) AS content",
    )


def require_date(validated: DataFrame, epoch_col: str, field: str) -> DataFrame:
    """For date-partitioned writes, reject otherwise valid rows as 'no_date' if `epoch_col` is outside years 1 to 9999."""
    has_invalid_date = F.isnull("reason") & ~is_valid_epoch(epoch_col)
    reject_columns = {
        "reason": F.lit("no_date"),
        "field": F.lit(field),
        "content": F.to_json(F.struct("*")),
    }
    return validated.withColumns(
        {
            name: F.when(has_invalid_date, value).otherwise(F.col(name))
            for name, value in reject_columns.items()
        }
    )


def unreadable_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return unreadable payloads, each with its `reason` and its body as `content`. Elements aren't decoded."""
    validated = apply_checks(decode_payloads(payloads, feed), PAYLOAD_CHECKS)
    return (
        validated.filter("fault IS NOT NULL")
        .withColumnRenamed("body", "content")
        .drop("fault", "items")
    )
