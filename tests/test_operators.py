import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from wardhouse.operators import profile as P
from wardhouse.functions.conform import unpacked_key
from wardhouse.operators.dedupe import clean_rows, conflicting_keys, key_status, last_row_wins
from wardhouse.operators.graph import components_by_shared_values
from wardhouse.operators.keys import assign_surrogate_keys
from wardhouse.operators.merge import delete_rows, evolve_columns, type1_merge

AS_OF = datetime(2021, 1, 1)


def test_clean_rows_collapses_copies_and_drops_conflicts(spark):
    rows = [("a", 1), ("a ", 1), ("b", 1), ("b", 2), ("c", 3), (None, 4)]
    df = spark.createDataFrame(rows, "id string, v int")
    got = sorted(tuple(r) for r in clean_rows(df, "id").collect())
    assert got == [("a", 1), ("c", 3)]
    status = {r.id: (r.raw_rows, r.distinct_rows, r.status) for r in key_status(df, "id").collect()}
    assert status == {"a": (2, 1, "repeated"), "b": (2, 2, "conflict"), "c": (1, 1, "single")}


def test_last_row_wins_by_file_then_line(spark):
    rows = [("k", "x", "f_00001.csv", 2), ("k", "y", "f_00002.csv", 1), ("k", "z", "f_00001.csv", 9), ("j", "q", "f_00001.csv", 1)]
    df = spark.createDataFrame(rows, "k string, v string, source_file string, line_no long")
    got = {r.k: r.v for r in last_row_wins(df, ["k"], ["v"]).collect()}
    assert got == {"k": "y", "j": "q"}


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    ids = [f"id{i:04d}" for i in range(500)]
    one = spark.createDataFrame([(i,) for i in ids], "id string").coalesce(1)
    seven = spark.createDataFrame([(i,) for i in reversed(ids)], "id string").repartition(7)
    a = {r.id: r.sk for r in assign_surrogate_keys(one, ["id"], "sk", 10, num_partitions=3).collect()}
    b = {r.id: r.sk for r in assign_surrogate_keys(seven, ["id"], "sk", 10, num_partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(11, 511))
    assert a["id0000"] == 11 and a["id0499"] == 510


def test_type1_merge_inserts_overwrites_with_null_and_keeps_absent(spark):
    first = spark.createDataFrame([("m1", "Aspirin", Decimal("10.00")), ("m2", "Other", Decimal("3.00"))], "MedicationID string, Description string, BaseCost decimal(18,2)")
    dim = type1_merge(None, first, "MedicationID", "MedicationSK", ["Description", "BaseCost"], AS_OF).cache()
    second = spark.createDataFrame([("m1", None, Decimal("12.00")), ("m3", "New", Decimal("1.00"))], "MedicationID string, Description string, BaseCost decimal(18,2)")
    later = datetime(2021, 2, 1)
    merged = {r.MedicationID: r for r in type1_merge(dim, second, "MedicationID", "MedicationSK", ["Description", "BaseCost"], later).collect()}
    before = {r.MedicationID: r for r in dim.collect()}
    assert merged["m1"].MedicationSK == before["m1"].MedicationSK
    assert merged["m1"].Description is None and merged["m1"].BaseCost == Decimal("12.00")
    assert merged["m1"].InsertDate == AS_OF
    assert merged["m2"].Description == "Other"
    assert merged["m3"].MedicationSK == 3 and merged["m3"].InsertDate == later
    again = type1_merge(dim, first, "MedicationID", "MedicationSK", ["Description", "BaseCost"], later)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))


def test_delete_keeps_rows_with_null_predicate_and_evolve_adds_nulls(spark):
    df = spark.createDataFrame([("a", 1.5), (None, 2.0), ("b", 3.0)], "id string, h double")
    kept = delete_rows(df, F.col("id").isin(["a"]))
    assert sorted((r.id or "") for r in kept.collect()) == ["", "b"]
    evolved = evolve_columns(df, drop=["h"], add={"h": "int", "t": "timestamp_ntz"})
    assert evolved.dtypes == [("id", "string"), ("h", "int"), ("t", "timestamp_ntz")]
    assert all(r.h is None and r.t is None for r in evolved.collect())


def test_percent_of_total_rounds_half_up(spark):
    df = spark.createDataFrame([("x", 1), ("y", 2)], "g string, count long")
    got = {r.g: r.percentage for r in P.percent_of_total(df, "count").collect()}
    assert got == {"x": Decimal("33.33"), "y": Decimal("66.67")}


def test_text_length_profile(spark):
    df = spark.createDataFrame([("ab  ",), ("abc",), (None,)], "description string")
    r = P.text_length_profile(df, "description", "t").first()
    assert (r.max_description_length, r.avg_length) == (3, 2)


def test_key_and_orphan_profiles(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 3), ("c ", 4)], "id string, v int")
    r = P.key_profile(df, ["id"], "t").first()
    assert (r.row_count, r.null_keys, r.distinct_keys, r.shared_keys, r.conflicting_keys) == (6, 1, 3, 2, 1)
    parent = spark.createDataFrame([("a",), ("c",)], "id string")
    child = spark.createDataFrame([("a",), (" c",), ("x",), ("x",), ("",), (None,)], "ref string")
    o = P.orphan_profile(child, "ref", parent, "id", "child.ref").first()
    assert (o.checked_rows, o.orphan_rows, o.orphan_keys) == (4, 2, 1)


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_value = {}
    for node, value in pairs:
        find(node)
        by_value.setdefault(value, []).append(node)
    for nodes in by_value.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_brute_force_with_chains_and_a_hot_value(spark):
    pairs = [(f"n{i:03d}", f"v{i}") for i in range(60)]
    pairs += [(f"n{i:03d}", f"v{i + 1}") for i in range(0, 30)]  # a long chain n000..n030
    pairs += [(f"n{i:03d}", "hot") for i in range(40, 60)]  # one value shared by many nodes
    pairs += [("n099", "alone")]
    df = spark.createDataFrame(pairs, "node string, value string")
    got = {r.node: r.component for r in components_by_shared_values(df).collect()}
    assert got == _brute_components(pairs)


def test_fingerprinted_clean_rows_tell_apart_rows_that_differ_only_in_nulls(spark):
    rows = [("k", None, "x", "wide"), ("k", "x", None, "wide"), ("m", "a", "b", "t"), ("m", "a", "b", "t"), ("n", "a", "b", "t1"), ("n", "a", "b", "t2")]
    df = spark.createDataFrame(rows, "id string, a string, b string, text string")
    got = sorted(tuple(r) for r in clean_rows(df, "id", ["id", "a"]).collect())
    assert got == [("m", "a")]
    assert sorted(tuple(r) for r in clean_rows(df, "id").collect()) == [("m", "a", "b", "t")]


def test_surrogate_keys_on_whole_rows_keep_the_rows(spark):
    rows = spark.createDataFrame([(f"k{i:03d}", i * 2) for i in range(200)], "k string, v int").repartition(5)
    out = assign_surrogate_keys(rows, ["k"], "sk", 100, num_partitions=4, whole_rows=True)
    got = {r.k: (r.v, r.sk) for r in out.collect()}
    assert got == {f"k{i:03d}": (i * 2, 101 + i) for i in range(200)}


def test_components_follow_a_long_chain_in_random_order(spark):
    ids = list(range(1000))
    random.Random(8).shuffle(ids)
    links = [(ids[i], f"link {i}") for i in range(999)] + [(ids[i + 1], f"link {i}") for i in range(999)] + [(5000, "alone")]
    got = {r.node: r.component for r in components_by_shared_values(spark.createDataFrame(links, "node int, value string")).collect()}
    assert got == {i: 0 for i in ids} | {5000: 5000}


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_conflicting_keys_take_one_shuffle(spark):
    rows = [("a ", "x", None), ("a", None, "x"), ("b", "x", "y"), (" b", "x", "y"), ("c", None, None), (None, "x", "y"), (None, "y", "x")]
    found = conflicting_keys(spark.createDataFrame(rows, "id string, v string, w string"), "id")
    assert _shuffles(found) == 1
    assert [r.id for r in found.collect()] == ["a"]


def test_packed_keys_give_the_same_clean_rows(spark):
    # Made-up ids: two UUIDs, one of them repeated with a space, a plain text and a conflict.
    one, two = "00000000-0000-4000-8000-000000000001", "00000000-0000-4000-8000-000000000002"
    rows = [(one, two, 1), (f"{one} ", two, 1), (two, " p ", 2), ("plain", None, 3), ("twice", "x", 4), ("twice", "x ", 4)]
    df = spark.createDataFrame(rows, "id string, patient string, n int")
    packed = clean_rows(df, "id", ["id", "patient", "n"], ("id", "patient"))
    assert dict(packed.dtypes) == {"id": "binary", "patient": "string", "n": "int"}
    got = packed.withColumn("id", unpacked_key("id")).collect()
    assert sorted(map(str, got)) == sorted(map(str, clean_rows(df, "id", ["id", "patient", "n"]).collect())) and len(got) == 3
