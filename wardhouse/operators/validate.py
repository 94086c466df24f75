"""Declared-type and width checks for staged text, failing a load or reporting every bad value."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    """What a text column must hold: a width in characters and/or a type its text converts to.

    ``convert`` maps the text column to the typed value, NULL when the text does not convert.
    Empty text and NULL always pass (an absent value is not a bad value).
    """

    width: int | None = None
    convert: Callable[[Column], Column] | None = None
    reason: str = "bad_value"

    def failed(self, col: Column) -> Column:
        present = col.isNotNull() & (col != "")
        checks = []
        if self.width is not None:
            checks.append(F.length(col) > self.width)
        if self.convert is not None:
            checks.append(self.convert(col).isNull())
        if not checks:
            return F.lit(False)
        bad = checks[0]
        for c in checks[1:]:
            bad = bad | c
        return present & bad


def enforce_schema(df: DataFrame, rules: dict[str, ColumnRule], on_error: str = "fail", keep: list[str] | None = None) -> DataFrame:
    """Check each ruled column.

    ``on_error="fail"`` returns the rows unchanged but makes any bad value raise an error when its
    column is computed (the check travels with the column, so it runs wherever the value is
    used). ``on_error="report"`` returns one row per bad value instead: the ``keep`` columns that
    identify the row, column_name, reason and bad_value.
    """
    if on_error == "fail":
        checked = {
            name: F.when(
                rule.failed(F.col(name)),
                F.raise_error(F.concat(F.lit(f"{rule.reason} in column {name}: "), F.col(name))),
            ).otherwise(F.col(name))
            for name, rule in rules.items()
        }
        return df.withColumns(checked)
    if on_error != "report":
        raise ValueError("on_error must be 'fail' or 'report'")
    cells = F.array(
        *[
            F.when(
                rule.failed(F.col(name)),
                F.struct(F.lit(name).alias("column_name"), F.lit(rule.reason).alias("reason"), F.col(name).alias("bad_value")),
            )
            for name, rule in rules.items()
        ]
    )
    keep = keep or []
    return (
        df.select(*keep, F.explode(cells).alias("_cell"))
        .where(F.col("_cell").isNotNull())
        .select(*keep, "_cell.column_name", "_cell.reason", "_cell.bad_value")
    )
