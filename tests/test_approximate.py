"""Queries without one fixed answer, checked against exact or brute-force computations."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from wardhouse import model as M
from wardhouse.functions import conform as C
from wardhouse.plans import analytics, encounters, loads
from wardhouse.sources import Sources


def test_approx_distinct_patients_within_tolerance(spark, smoke_dir):
    got = {(r.organization, r.month): r.approx_patients for r in analytics.approx_distinct_patients_by_org(spark, smoke_dir).collect()}
    enc = M.encounter_model(Sources(spark, smoke_dir).encounters).where(F.col("start_time").isNotNull())
    exact = {
        (r.organization, r.month): r.n
        for r in enc.groupBy("organization", C.month_text("start_time").alias("month"))
        .agg(F.count_distinct("patient").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.05 * max(n, 1))
    assert close >= 0.95 * len(exact)


def test_small_organizations_do_not_reserve_room_for_a_large_one(spark, smoke_dir, tmp_path):
    enc = Sources(spark, smoke_dir).encounters.limit(1)
    visits = spark.range(300).select(F.col("id").cast("string").alias("id"), (F.col("id") % 3).cast("string").alias("patient"))
    rows = enc.drop("id", "patient", "organization", "start").crossJoin(visits).withColumns(
        {"patient": F.when(F.col("patient") == "0", " ").otherwise(F.col("patient")), "organization": F.lit("made-up"), "start": F.lit("2020-01-02T03:04:05Z")}
    )
    rows.select(*enc.columns).write.parquet(str(tmp_path / "encounters.parquet"))
    found = analytics.approx_distinct_patients_by_org(spark, str(tmp_path))
    # A patient that is blank after trimming is a value like any other.
    assert [tuple(r) for r in found.collect()] == [("made-up", "2020-01", 3.0)]
    # The registers of approx_count_distinct take their full size in every group from the first row on.
    assert "approx_count_distinct" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_approx_quantiles_within_one_percent_of_rank(spark, smoke_dir):
    got = {r.EncounterClass: r for r in encounters.approx_claim_cost_quantiles(spark, smoke_dir).collect()}
    enc = M.clean_encounters(Sources(spark, smoke_dir).encounters)
    claims = defaultdict(list)
    for r in enc.select(C.encounter_class("encounterclass").alias("c"), "total_claim_cost").collect():
        if r.total_claim_cost is not None:
            claims[r.c].append(r.total_claim_cost)
    assert set(got) == set(claims)
    for cls, values in claims.items():
        values.sort()
        n = len(values)
        assert got[cls].n == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[cls], field)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_identity_clusters_match_union_find(spark, smoke_dir):
    patients = Sources(spark, smoke_dir).patients.select(
        F.trim("id").alias("id"), *[F.trim(c).alias(c) for c in ("ssn", "drivers", "passport")]
    ).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    holder = {}
    for r in patients:
        if r.id is None:
            continue
        find(r.id)
        for kind in ("ssn", "drivers", "passport"):
            value = getattr(r, kind)
            if value:
                other = holder.setdefault((kind, value), r.id)
                a, b = find(other), find(r.id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in analytics.patient_identity_clusters(spark, smoke_dir).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_forecast_covers_every_payer_for_each_month_ahead(spark, smoke_dir):
    out = analytics.monthly_cost_forecast(spark, smoke_dir, horizon=3).collect()
    payers = {r.PayerName for r in out}
    assert len(out) == 3 * len(payers)
    assert all(r.forecast_claim_cost >= 0 for r in out)


def test_derived_feed_names_ten_fact_rows(spark, smoke_dir, warehouse_dir):
    feed = loads.derive_completion_feed(spark, smoke_dir, warehouse_dir=warehouse_dir).collect()
    fact = {r.EncounterID: r.accm_txn_create_time for r in loads._store(spark, warehouse_dir).read("FactEncounter").collect()}
    assert len(feed) == 10 and len({r.txn_id for r in feed}) == 10
    assert all((r.accm_txn_complete_time - fact[r.txn_id]).total_seconds() == 48 * 3600 for r in feed)


def test_staging_replaces_and_reports_source_counts(spark, smoke_dir, warehouse_dir):
    first = {r.table_name: (r.rows_loaded, r.load_order) for r in loads.stage_sources(spark, smoke_dir, warehouse_dir=warehouse_dir).collect()}
    again = {r.table_name: (r.rows_loaded, r.load_order) for r in loads.stage_sources(spark, smoke_dir, warehouse_dir=warehouse_dir).collect()}
    assert first == again
    src = Sources(spark, smoke_dir)
    assert {t: n for t, (n, _) in first.items()} == {t: src.table(t).count() for t in first}
    assert [t for t, _ in sorted(first.items(), key=lambda kv: kv[1][1])][:2] == ["organizations", "providers"]


def test_forecast_matches_a_least_squares_fit_done_by_hand(spark, smoke_dir):
    import numpy as np

    src = Sources(spark, smoke_dir)
    enc = M.with_payer_name(M.encounter_model(src.encounters), src.payers).where(F.col("start_time").isNotNull())
    monthly = (
        enc.groupBy("PayerName", (F.col("Year") * 12 + F.col("Month") - 1).alias("m"))
        .agg(F.sum("TotalClaimCost").cast("double").alias("cost"))
        .collect()
    )
    series = defaultdict(dict)
    for r in monthly:
        series[r.PayerName][r.m] = r.cost
    got = {(r.PayerName, r.months_ahead): float(r.forecast_claim_cost) for r in analytics.monthly_cost_forecast(spark, smoke_dir).collect()}
    last = max(m for points in series.values() for m in points)
    for payer, points in series.items():
        months = range(min(points), last + 1)
        xs = [m - last for m in months]
        ys = [points.get(m) or 0.0 for m in months]
        if len(xs) >= 2:
            slope, intercept = np.polyfit(xs, ys, 1)
        else:
            slope, intercept = 0.0, ys[0]
        for ahead in (1, 2, 3):
            want = max(intercept + slope * ahead, 0.0)
            assert abs(got[(payer, ahead)] - want) <= 0.01 + 1e-6 * abs(want)
