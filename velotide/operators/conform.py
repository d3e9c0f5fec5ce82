"""Schema validation that rejects invalid rows with a reason instead of failing the load."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.schemas import MAX_TEXT_LENGTH, MAX_ZIP_LENGTH, TableSpec

# Text columns with a length limit other than MAX_TEXT_LENGTH; None means unlimited.
_LENGTH_LIMIT_OVERRIDES = {"zip": MAX_ZIP_LENGTH, "data": None}


class Check(NamedTuple):
    """A validation rule on `field` that rejects a row with `reason` if the SQL condition `fails` is true."""

    reason: str
    field: str
    fails: str


def apply_checks(rows: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Add the `reason` and `field` of the first check that a row fails; both are null if all checks pass."""
    checks = list(checks)
    reason_cases = " ".join(
        f"WHEN {check.fails} THEN '{check.reason}'" for check in checks
    )
    field_cases = " ".join(
        f"WHEN {check.fails} THEN '{check.field}'" for check in checks
    )
    return rows.selectExpr(
        "*", f"CASE {reason_cases} END AS reason", f"CASE {field_cases} END AS field"
    )


def filter_accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed every check, without the validation columns."""
    return checked.filter("reason IS NULL").drop("reason", "field", "content")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """Return the rows that failed a check."""
    return checked.filter("reason IS NOT NULL")


def length_check(
    column: str, field: str | None = None, limit: int = MAX_TEXT_LENGTH
) -> Check:
    """Build a check that rejects text longer than `limit` Unicode code points."""
    return Check("text_too_long", field or column, f"length(`{column}`) > {limit}")


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate and cast the columns of `spec` that are present in `rows`; other columns pass through.

    The `reason` is 'missing_value' for a null key or required column, 'bad_value' for a value
    outside its column's type or range, or 'text_too_long'. Rejected rows keep their original values
    as JSON in `content`.
    """
    input_columns = set(rows.columns)
    columns = {
        name: dtype for name, dtype in spec.columns.items() if name in input_columns
    }
    checks = []
    for name, dtype in columns.items():
        if name in (*spec.key, *spec.required):
            checks.append(Check("missing_value", name, f"`{name}` IS NULL"))
        if dtype != "string":
            checks.append(
                Check(
                    "bad_value",
                    name,
                    f"`{name}` IS NOT NULL AND try_cast(`{name}` AS {dtype}) IS NULL",
                )
            )
        elif limit := _LENGTH_LIMIT_OVERRIDES.get(name, MAX_TEXT_LENGTH):
            checks.append(length_check(name, limit=limit))
    content = F.when(F.isnotnull("reason"), F.to_json(F.struct(*columns)))
    casts = {
        name: F.expr(f"try_cast(`{name}` AS {dtype})")
        for name, dtype in columns.items()
    }
    return apply_checks(rows, checks).withColumns({"content": content, **casts})
