"""Extract each station's postal code, neighbourhoods and borough from reverse-geocode responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.places import (
    PLACE_TAGS,
    flatten_address_components,
    has_type,
    extract_place,
)
from velotide.operators.conform import length_check
from velotide.operators.merge import first_per_key
from velotide.plans.payloads import check_items, decode_payloads
from velotide.schemas import GEOCODES, MAX_ZIP_LENGTH

RESULT_TYPE = "struct<address_components: array<struct<short_name: string, long_name: string, types: array<string>>>>"

PLACE_COLUMNS = ("zip", "hood_1", "hood_2", "borough")
PLACE_CHECKS = (
    length_check("zip", limit=MAX_ZIP_LENGTH),
    *(length_check(name) for name in PLACE_COLUMNS[1:]),
)


def flatten_components(responses: DataFrame) -> DataFrame:
    """Return one row per address component, with its position in the response."""
    envelope = "response_id", "station_id"
    return (
        decode_payloads(responses, GEOCODES, RESULT_TYPE)
        .select(
            *envelope,
            F.posexplode("items.address_components").alias("result_pos", "components"),
        )
        .select(
            *envelope,
            "result_pos",
            F.posexplode("components").alias("component_pos", "component"),
        )
        .filter("component IS NOT NULL")
        .selectExpr(
            "response_id",
            "result_pos",
            "component_pos",
            "station_id",
            "component.short_name",
            "component.long_name",
            "concat_ws(',', component.types) AS types",
            f"{has_type('component.types', *PLACE_TAGS)} AS is_place",
        )
    )


def parse_response_components(responses: DataFrame) -> DataFrame:
    """Parse each response into a flat array of address `components`, or set `fault` if it is unreadable."""
    decoded = decode_payloads(responses, GEOCODES, RESULT_TYPE)
    return decoded.withColumn(
        "components", F.expr(flatten_address_components("items"))
    ).drop("items")


def parse_response_places(responses: DataFrame) -> DataFrame:
    """Extract the place from each response. Unreadable responses and over-length values get a rejection `reason`.

    Component selection depends on document order, so it operates on each response's arrays without exploding them.
    """
    places = parse_response_components(responses).selectExpr(
        "*", f"{extract_place('components')} AS item"
    )
    return check_items(
        places.selectExpr(
            "* EXCEPT (components)", "item.*", "fault IS NULL AS readable"
        ),
        PLACE_CHECKS,
    )


def anti_join_located(stations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return stations with no location row, keyed by `station_id`. A row with null place columns counts as a match."""
    located_ids = locations.select("station_id").distinct()
    return stations.withColumnRenamed("id", "station_id").join(
        located_ids, "station_id", "left_anti"
    )


def count_locations(stations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return stations by `station_id`, with `location_rows` and `distinct_zips` counts and the first row's `zip`."""
    location_stats = locations.groupBy("station_id").agg(
        F.count("*").alias("location_rows"),
        F.count_distinct("zip").alias("distinct_zips"),
        F.min_by("zip", "id").alias("zip"),
    )
    joined = stations.withColumnRenamed("id", "station_id").join(
        location_stats, "station_id", "left"
    )
    return joined.fillna(0, ["location_rows", "distinct_zips"])


def distinct_zips(locations: DataFrame) -> DataFrame:
    """Return the distinct station count and lowest station id for each postal code, including null."""
    return locations.groupBy("zip").agg(
        F.count_distinct("station_id").alias("stations"),
        F.min("station_id").alias("sample_station_id"),
    )


def earliest_geocode_results(
    geocode_results: DataFrame, stations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the earliest result, if any, per station with no location. Expects places from readable responses."""
    earliest = first_per_key(
        geocode_results, ["station_id"], ["fetched_at", "response_id"]
    )
    return earliest.join(
        anti_join_located(stations, locations), "station_id", "left_semi"
    )


def station_places(locations: DataFrame) -> DataFrame:
    """Return `zip`, `borough` and `hood` from each station's first stored location row."""
    return first_per_key(locations, ["station_id"], ["id"]).selectExpr(
        "station_id", "zip", "borough", "hood_1 AS hood"
    )
