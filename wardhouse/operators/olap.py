"""Generic cube operations over a star-joined model: measures, members, hierarchies and the
slice, dice, drill and pivot operations a cube client asks for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# The additive measures of the encounter cube: column name -> output name.
MEASURES = {
    "BaseEncounterCost": "total_cost",
    "TotalClaimCost": "claim_cost",
}


def measure_columns(measures: dict[str, str] | None = None, count_as: str = "encounters") -> list[Column]:
    """Sums of the measure columns plus a row count."""
    measures = MEASURES if measures is None else measures
    return [F.sum(c).alias(n) for c, n in measures.items()] + [F.count(F.lit(1)).alias(count_as)]


def cube_measures(model: DataFrame, by: list[str], measures: list[Column] | None = None) -> DataFrame:
    """Measures grouped by the given attributes (all at member level)."""
    return model.groupBy(*by).agg(*(measures or measure_columns()))


def cube_attributes(model: DataFrame, attributes: list[str], measures: list[Column] | None = None) -> DataFrame:
    """Every combination of the attributes at member level or All, with grouping_id.

    Bit i of grouping_id (counting from the last attribute) is set when that attribute is All,
    so a NULL member and All stay apart.
    """
    return model.cube(*attributes).agg(
        F.grouping_id(*attributes).cast("int").alias("grouping_id"), *(measures or measure_columns())
    )


def hierarchy_levels(
    model: DataFrame,
    levels: list[tuple[str, list[str]]],
    measures: list[Column] | None = None,
) -> DataFrame:
    """Roll measures up a hierarchy given as (level name, columns of that level), finest first.

    One grouping-sets aggregate; each row is labelled with its level, and columns below the level
    are NULL.
    """
    all_cols = levels[0][1]
    sets = [[F.col(c) for c in cols] for _, cols in levels]
    rolled = model.groupingSets(sets, *all_cols).agg(
        F.grouping_id(*all_cols).alias("_gid"), *(measures or measure_columns())
    )
    label = None
    for name, cols in levels:
        bits = sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in cols)
        cond = F.col("_gid") == bits
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return rolled.withColumn("level", label).drop("_gid")


def dimension_members(dim: DataFrame, keys: list[str], name: str | None = None) -> DataFrame:
    """Distinct members of an attribute: its key columns and, when given, its display name."""
    cols = keys + ([name] if name and name not in keys else [])
    return dim.select(*cols).distinct()


def drill_down(model: DataFrame, path: dict[str, object], next_level: list[str], measures: list[Column] | None = None) -> DataFrame:
    """Measures for the children of one member: fix the path, group by the next level."""
    cond = F.lit(True)
    for col, value in path.items():
        cond = cond & (F.col(col) == F.lit(value))
    return model.where(cond).groupBy(*next_level).agg(*(measures or measure_columns()))


def slice_cube(model: DataFrame, attribute: str, value: object, by: list[str], measures: list[Column] | None = None) -> DataFrame:
    """Fix one attribute to one member and show the measures by other attributes."""
    return model.where(F.col(attribute) == F.lit(value)).groupBy(*by).agg(*(measures or measure_columns()))


def dice_cube(model: DataFrame, filters: dict[str, list], by: list[str], measures: list[Column] | None = None) -> DataFrame:
    """Keep the members listed for two or more attributes, then aggregate."""
    cond = F.lit(True)
    for col, members in filters.items():
        cond = cond & F.col(col).isin(list(members))
    return model.where(cond).groupBy(*by).agg(*(measures or measure_columns()))


def pivot_cube(model: DataFrame, rows: list[str], column: Column, values: list[str], measure: Callable[[], Column]) -> DataFrame:
    """Rows against the listed column members; the members are given, so no job finds them first.

    Empty cells are NULL.
    """
    return model.withColumn("_pivot", column).groupBy(*rows).pivot("_pivot", values).agg(measure()).select(*rows, *values)


def star_join(fact: DataFrame, dimensions: dict[str, tuple[DataFrame, str, str]], attributes: dict[str, dict[str, str] | list[str]]) -> DataFrame:
    """Join the fact to only the dimensions whose attributes are asked for.

    ``dimensions`` maps a name to (dimension, fact key, dimension key); ``attributes`` maps a
    dimension name to the attribute columns wanted, or to {column: name in the result}. Facts whose
    key is NULL or matches nothing keep their measures and show the Unknown member for text
    attributes; a NULL attribute of a known member stays NULL.
    """
    out = fact
    for name, cols in attributes.items():
        dim, fk, pk = dimensions[name]
        cols = cols if isinstance(cols, dict) else {c: c for c in cols}
        key = f"_{name}_pk"
        picked = dim.select(F.col(pk).alias(key), *[F.col(c).alias(new) for c, new in cols.items()])
        out = out.join(picked, out[fk] == F.col(key), "left")
        text = [n for n, kind in picked.dtypes if kind == "string" and n != key]
        out = out.withColumns({c: F.when(F.col(key).isNull(), F.lit(UNKNOWN)).otherwise(F.col(c)) for c in text}).drop(key)
    return out
