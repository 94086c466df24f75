from datetime import datetime

from pyspark.sql import functions as F

from wardhouse.operators.scd2 import apply_patient_extract
from wardhouse.plans import warehouse as W
from wardhouse.sources import SOURCE_SCHEMAS, TableStore

JAN, FEB, MAR = datetime(2021, 1, 4, 2), datetime(2021, 2, 1, 2), datetime(2021, 3, 1, 2)


def _patients(spark, rows):
    """Made-up patient extract rows: (id, last, address, extracted_at)."""
    schema = SOURCE_SCHEMAS["patients"]
    full = []
    for pid, last, address, at in rows:
        values = {f.name: None for f in schema.fields}
        values.update(id=pid, last=last, address=address, extracted_at=at, first="F", ssn="999-00-0000")
        full.append(tuple(values[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def _history(dim):
    return sorted(
        ((r.PatientID, r.LastName, r.Address, r.StartDate, r.EndDate, r.IsCurrent) for r in dim.collect()),
        key=lambda t: (t[0], t[3]),
    )


def test_address_change_adds_version_and_last_name_overwrites(spark, tmp_path):
    extracts = _patients(
        spark,
        [
            ("p1", "Smith", "1 Elm", JAN),
            ("p2", "Jones", "2 Oak", JAN),
            ("p3", "Brown", None, JAN),
            ("p4", "Gray", "4 Ash", JAN),
            ("p1", "Smith", "9 Pine", FEB),  # moved
            ("p2", "Jonas", "2 Oak", FEB),  # new last name only
            ("p3", "Brown", "3 Fir", FEB),  # NULL address gains a value
            ("p4", "Grey", "5 Ash", MAR),  # both change, p4 skipped February
            ("p4", "Grey", "5 Ash", MAR),  # a repeated row counts once
            ("p5", "New", "6 Yew", MAR),  # joins late
        ],
    )
    store = TableStore(spark, str(tmp_path / "wh"))
    dim = W.load_patient_dim(store, extracts)
    assert _history(dim) == [
        ("p1", "Smith", "1 Elm", JAN, FEB, False),
        ("p1", "Smith", "9 Pine", FEB, None, True),
        ("p2", "Jonas", "2 Oak", JAN, None, True),
        ("p3", "Brown", None, JAN, FEB, False),
        ("p3", "Brown", "3 Fir", FEB, None, True),
        ("p4", "Gray", "4 Ash", JAN, MAR, False),
        ("p4", "Grey", "5 Ash", MAR, None, True),
        ("p5", "New", "6 Yew", MAR, None, True),
    ]
    keys = [r.PatientSK for r in dim.collect()]
    assert len(set(keys)) == len(keys) and min(keys) == 1
    # Running the load again applies nothing new.
    again = W.load_patient_dim(store, extracts)
    assert _history(again) == _history(dim)
    assert sorted(r.PatientSK for r in again.collect()) == sorted(keys)


def test_missing_patient_stays_current(spark):
    first = _patients(spark, [("p1", "A", "x", JAN), ("p2", "B", "y", JAN)])
    dim = apply_patient_extract(None, first, JAN)
    second = _patients(spark, [("p1", "A", "z", FEB)])
    dim = apply_patient_extract(dim, second, FEB)
    current = {r.PatientID: r.Address for r in dim.where("IsCurrent").collect()}
    assert current == {"p1": "z", "p2": "y"}


def _feed(spark, rows):
    """Made-up completion feed lines: (txn_id, time text, file, line)."""
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["completions"])


def test_completions_last_valid_line_wins_and_hours_count_boundaries(spark):
    created = datetime(2020, 1, 1, 10, 59)
    fact = spark.createDataFrame(
        [("e1", created, None, None), ("e2", datetime(2020, 1, 1, 11, 1), None, None), ("e3", created, None, None)],
        "EncounterID string, accm_txn_create_time timestamp_ntz, accm_txn_complete_time timestamp_ntz, txn_process_time_hours int",
    )
    feed = _feed(
        spark,
        [
            ("e1", "2020-01-01 12:00:00.000", "t_00001.csv", 2),
            ("e1 ", "2020-01-01 11:01:00.000", "t_00001.csv", 7),  # later line, earlier time: it wins
            ("e2", "01/01/2020 10:59:00 AM", "t_00001.csv", 3),
            ("e2", "pending", "t_00002.csv", 1),  # unreadable: quarantined, ignored
            ("zz", "2020-01-01 12:00:00.000", "t_00001.csv", 4),  # unknown id
        ],
    )
    winners, bad = W.completion_winners(feed)
    assert [r.txn_id for r in bad.collect()] == ["e2"]
    out = {r.EncounterID: (r.accm_txn_complete_time, r.txn_process_time_hours) for r in W.apply_completions(fact, winners).collect()}
    assert out == {
        "e1": (datetime(2020, 1, 1, 11, 1), 1),
        "e2": (datetime(2020, 1, 1, 10, 59), -1),
        "e3": (None, None),
    }
    once = {r.EncounterID: tuple(r) for r in W.apply_completions(fact, winners).collect()}
    twice = {r.EncounterID: tuple(r) for r in W.apply_completions(W.apply_completions(fact, winners), winners).collect()}
    assert once == twice


def test_derived_feed_gives_48_hours(spark):
    created = datetime(2020, 5, 5, 10, 30)
    fact = spark.createDataFrame(
        [(f"e{i}", created, None, None) for i in range(12)] + [("n", None, None, None)],
        "EncounterID string, accm_txn_create_time timestamp_ntz, accm_txn_complete_time timestamp_ntz, txn_process_time_hours int",
    )
    feed = W.derive_feed(fact)
    assert feed.count() == 10
    winners = feed.select("txn_id", F.col("accm_txn_complete_time").alias("complete_time"))
    hours = [r.txn_process_time_hours for r in W.apply_completions(fact, winners).where("accm_txn_complete_time IS NOT NULL").collect()]
    assert hours == [48] * 10


def test_calendar_has_backfill_and_names(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    dim = W.load_date_dim(store, spark)
    assert dim.count() == 47847
    leap = dim.where("DateKey = 20200229").first()
    assert (leap.Quarter, leap.MonthName, leap.DayName, leap.IsWeekend) == (1, "February", "Saturday", True)
    assert W.load_date_dim(store, spark).count() == 47847


def test_reset_empties_tables_and_keys_restart(spark, tmp_path, smoke_dir):
    from wardhouse.sources import Sources

    store = TableStore(spark, str(tmp_path / "wh"))
    payers = Sources(spark, smoke_dir).payers
    first = W.load_payer_dim(store, payers, JAN)
    W.reset_tables(store, ("DimPayer",))
    assert store.read("DimPayer").count() == 0
    again = W.load_payer_dim(store, payers, FEB)
    assert sorted(r.PayerSK for r in again.collect()) == sorted(r.PayerSK for r in first.collect())
    assert {r.InsertDate for r in again.collect()} == {FEB}


def test_set_based_history_equals_extracts_applied_one_by_one(spark, smoke_dir):
    from wardhouse.operators.scd2 import build_patient_history
    from wardhouse.sources import Sources

    patients = Sources(spark, smoke_dir).patients
    built = build_patient_history(patients)
    stepwise = None
    for (t,) in patients.select("extracted_at").distinct().orderBy("extracted_at").collect():
        stepwise = apply_patient_extract(stepwise, patients.where(F.col("extracted_at") == F.lit(t)), t).checkpoint()

    def versions(df):
        return sorted((tuple(r.asDict().values())[1:] for r in df.collect()), key=repr)

    assert versions(built) == versions(stepwise)
    keys = [r.PatientSK for r in built.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
