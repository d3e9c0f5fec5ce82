"""Transform weather responses into one row per postal code and local hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import LOCAL_ZONE, epoch_to_local, is_valid_epoch
from velotide.functions.documents import strict_cast_variant
from velotide.functions.status import weather_status
from velotide.operators.conform import Check, filter_accepted, length_check
from velotide.operators.merge import latest_per_key
from velotide.plans.payloads import (
    check_items,
    decode_payloads,
    element_type,
    explode_items,
    cast_items,
)
from velotide.schemas import (
    FORECASTS,
    MEASURE_TYPE,
    WEATHER,
    WEATHER_MEASURES,
    MAX_ZIP_LENGTH,
)


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


MEASURE_FIELDS = {name: _camel_case(name) for name in WEATHER_MEASURES}

# Maps each hourly weather column to its response field and data type.
HOUR_FIELDS = {
    "epoch": ("time", "bigint"),
    "summary": ("summary", "string"),
    "icon": ("icon", "string"),
    **{name: (field, MEASURE_TYPE) for name, field in MEASURE_FIELDS.items()},
}

HOUR_CHECKS = (
    Check(
        "bad_zip",
        "zip",
        f"zip IS NULL OR length(zip) NOT BETWEEN 1 AND {MAX_ZIP_LENGTH}",
    ),
    Check("no_time", "time", "epoch IS NULL"),
    *(
        Check(
            "missing_measure",
            field,
            f"{name} IS NULL AND {strict_cast_variant(f'item.{field}', 'double')} IS NULL",
        )
        for name, field in MEASURE_FIELDS.items()
    ),
    *(
        Check("out_of_range", field, f"{name} IS NULL")
        for name, field in MEASURE_FIELDS.items()
    ),
    length_check("summary"),
    length_check("icon"),
)


def explode_weather_hours(responses: DataFrame) -> DataFrame:
    """Return one typed row per response hour, plus one per unreadable response. Rejected rows have a `reason`."""
    items = explode_items(
        decode_payloads(responses, FORECASTS, element_type(HOUR_FIELDS.values()))
    )
    return check_items(cast_items(items, HOUR_FIELDS), HOUR_CHECKS)


def valid_hours(responses: DataFrame) -> DataFrame:
    """Return the hourly rows that pass validation for the weather table. `epoch` is not range-checked."""
    return filter_accepted(explode_weather_hours(responses))


def label_hours(hours: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert valid hours to weather rows with a local timestamp and an observed or predicted status."""
    localized = hours.withColumn("timestamp", epoch_to_local("epoch", zone))
    labelled = localized.withColumn(
        "status", weather_status(F.col("timestamp"), F.col("fetched_at"), zone)
    )
    return labelled.select(*WEATHER.data_columns, *WEATHER.lineage)


def latest_weather(hours: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the last fetched row with a valid epoch per postal code and local hour. A repeated DST hour yields one row."""
    return latest_per_key(
        label_hours(hours.filter(is_valid_epoch("epoch")), zone),
        WEATHER.key,
        WEATHER.lineage,
    )
