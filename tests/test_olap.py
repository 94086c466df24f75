from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardhouse.operators import olap as O
from wardhouse.operators.validate import ColumnRule, enforce_schema
from wardhouse.plans import cube


def _fact(spark):
    rows = [
        (1, 10, "2019", Decimal("1.00"), Decimal("2.00")),
        (2, 10, "2020", Decimal("3.00"), Decimal("4.00")),
        (3, None, "2020", Decimal("5.00"), None),  # made-up fact with no payer key
        (4, 99, "2020", Decimal("7.00"), Decimal("8.00")),  # a key no dimension row has
    ]
    return spark.createDataFrame(rows, "sk int, PayerKey int, Year string, BaseEncounterCost decimal(18,2), TotalClaimCost decimal(18,2)")


def test_star_join_keeps_unknown_members_in_totals(spark):
    payers = spark.createDataFrame([(10, "Medicaid")], "PayerSK int, PayerName string")
    model = O.star_join(_fact(spark), {"payer": (payers, "PayerKey", "PayerSK")}, {"payer": ["PayerName"]})
    got = {r.PayerName: (r.total_cost, r.encounters) for r in O.cube_measures(model, ["PayerName"]).collect()}
    assert got == {"Medicaid": (Decimal("4.00"), 2), "Unknown": (Decimal("12.00"), 2)}


def test_hierarchy_levels_sum_to_the_grand_total(spark, smoke_dir):
    out = cube.rollup_calendar(spark, smoke_dir)
    totals = {r.level: r.t for r in out.groupBy("level").agg(F.sum("total_cost").alias("t")).collect()}
    assert len(set(totals.values())) == 1 and set(totals) == {"day", "month", "quarter", "year", "all"}


def test_cube_grouping_id_separates_null_members_from_all(spark):
    model = _fact(spark).withColumn("Payer", F.col("PayerKey").cast("string"))
    out = {(r.grouping_id, r.Payer): r.encounters for r in O.cube_attributes(model, ["Payer"]).collect()}
    assert out[(0, None)] == 1 and out[(1, None)] == 4


def test_drill_slice_dice_and_pivot(spark):
    model = _fact(spark)
    assert {r.Year: r.encounters for r in O.drill_down(model, {"PayerKey": 10}, ["Year"]).collect()} == {"2019": 1, "2020": 1}
    assert O.slice_cube(model, "Year", "2020", []).first().encounters == 3
    assert O.dice_cube(model, {"Year": ["2020"], "PayerKey": [10, 99]}, []).first().total_cost == Decimal("10.00")
    pivot = O.pivot_cube(model, ["PayerKey"], F.col("Year"), ["2019", "2020"], lambda: F.sum("BaseEncounterCost"))
    cells = {r.PayerKey: (r["2019"], r["2020"]) for r in pivot.collect()}
    assert cells[10] == (Decimal("1.00"), Decimal("3.00")) and cells[99] == (None, Decimal("7.00"))
    members = O.dimension_members(model, ["Year"]).collect()
    assert sorted(r.Year for r in members) == ["2019", "2020"]


def test_enforce_schema_reports_or_fails(spark):
    # Made-up staged text with one over-wide id and one amount that is not a number.
    df = spark.createDataFrame([("a" * 51, "10.00", 1), ("ok", "abc", 2), ("ok", "", 3)], "id string, cost string, line long")
    rules = {
        "id": ColumnRule(width=50, reason="too_long"),
        "cost": ColumnRule(convert=lambda c: c.try_cast("decimal(18,2)"), reason="bad_money"),
    }
    report = sorted((r.line, r.column_name, r.reason) for r in enforce_schema(df, rules, "report", ["line"]).collect())
    assert report == [(1, "id", "too_long"), (2, "cost", "bad_money")]
    with pytest.raises(Exception, match="bad_money"):
        enforce_schema(df, rules, "fail").select("cost").collect()
    assert enforce_schema(df.where("line = 3"), rules, "fail").count() == 1
