"""The change log of patient extracts and the join of overlapping stays, against plain Python."""

import random
from datetime import datetime, timedelta

from wardhouse.operators.intervals import overlapping_pairs
from wardhouse.plans.patients import append_patient_changes, patient_changes
from wardhouse.sources import TableStore


def made_up_extracts(seed=5):
    """Four extracts of people who move, come, go and return."""
    rng = random.Random(seed)
    rows = []
    for month in range(1, 5):
        for person in range(40):
            if rng.random() < 0.8:
                row = (f" p{person} " if month % 2 else f"p{person}", rng.choice(["Ada", "ada", None]), rng.choice([1.5, 2.0, None]), datetime(2021, month, 1))
                rows += [row] * rng.choice([1, 1, 2])
    return rows


def brute_force(rows):
    extracts = {}
    for key, *values, at in rows:
        extracts.setdefault(at, {})[key.strip()] = values
    found, times = set(), sorted(extracts)
    for before, at in zip(times, times[1:]):
        old, new = extracts[before], extracts[at]
        found |= {(p, at, "joined", None, None, None) for p in new.keys() - old.keys()}
        found |= {(p, at, "left", None, None, None) for p in old.keys() - new.keys()}
        for p in old.keys() & new.keys():
            for name, a, b in zip(("last", "lat"), old[p], new[p]):
                if a != b:
                    found.add((p, at, "changed", name, a if a is None else str(a), b if b is None else str(b)))
    return found


def test_the_log_grows_by_what_is_new(spark, warehouse_dir):
    rows = made_up_extracts()
    table = lambda chosen: spark.createDataFrame(chosen, "id string, last string, lat double, extracted_at timestamp_ntz")
    want = brute_force(rows)
    at_once = [tuple(r) for r in patient_changes(table(rows)).collect()]
    assert len(at_once) == len(want) and set(at_once) == want
    store = TableStore(spark, warehouse_dir)
    files = []
    for month in (1, 2, 3, 4, 4):
        log = append_patient_changes(store, table([r for r in rows if r[-1].month <= month]))
        files.append(set(log.inputFiles()))
    assert all(a <= b for a, b in zip(files, files[1:])) and files[-1] == files[-2]
    log = [tuple(r) for r in log.collect()]
    assert len(log) == len(want) and set(log) == want
    assert patient_changes(table(rows[:1])).count() == 0


def test_overlaps_equal_comparing_every_pair(spark):
    """One patient with very many short stays and some of years, and others with few."""
    rng, first = random.Random(6), datetime(1969, 1, 1)
    rows = []
    for i in range(3000):
        start = first + timedelta(hours=rng.randrange(20_000))
        length = rng.choice([-1, 0, 1, 1, 2, 5, 30]) if i % 100 != 7 else rng.choice([900, 9000, 99_000])
        rows.append((f"e{i}", "p" if i % 3 else f"p{i % 40}", rng.choice("ABC") if i % 50 else None, start, start + timedelta(hours=length)))
    want = set()
    people = {}
    for row in rows:
        people.setdefault(row[1], []).append(row)
    for stays in people.values():
        stays = sorted((s for s in stays if s[4] > s[3] and s[2]), key=lambda s: (s[3], s[0]))
        for i, a in enumerate(stays):
            want |= {(a[0], b[0]) for b in stays[i + 1 :] if b[3] < a[4] and a[2] != b[2]}
    table = spark.createDataFrame(rows, "id string, patient string, org string, start timestamp_ntz, stop timestamp_ntz")
    found = [(r.first.id, r.second.id) for r in overlapping_pairs(table, "patient", "id", "start", "stop", "org").collect()]
    assert len(found) == len(want) > 1000 and set(found) == want
