"""Delimited source files read with positions; all file contents here are made up for the test."""

from wardhouse.sources.files import read_completions, read_csv, read_tsv

MED_COLUMNS = ["code", "description", "base_cost", "note"]


def test_csv_keeps_quoting_empty_text_and_exact_line_numbers(spark, tmp_path):
    folder = tmp_path / "meds"
    folder.mkdir()
    lines = ["CODE,DESCRIPTION,BASE_COST,NOTE", '1,"Aspirin, 81 MG","10.00",', '2,"Say ""hi""",,x']
    lines += [f"{i},Café {i},{i}.5,n" for i in range(3, 40)]
    (folder / "medications_00001.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (folder / "medications_00002.csv").write_text("CODE,DESCRIPTION,BASE_COST,NOTE\n99,Last,1.00,z\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        rows = {(r.source_file, r.line_no): r for r in read_csv(spark, str(folder), MED_COLUMNS).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    first = rows[("medications_00001.csv", 2)]
    assert (first.code, first.description, first.base_cost, first.note) == ("1", "Aspirin, 81 MG", "10.00", "")
    second = rows[("medications_00001.csv", 3)]
    assert (second.description, second.base_cost) == ('Say "hi"', "")
    assert rows[("medications_00001.csv", 40)].code == "39"
    assert rows[("medications_00001.csv", 19)].description == "Café 18"
    assert rows[("medications_00002.csv", 2)].code == "99"
    assert len(rows) == 39 + 1


def test_tsv_with_crlf_rows(spark, tmp_path):
    path = tmp_path / "conditions_00001.txt"
    path.write_bytes(b"START\tSTOP\tCODE\r\n2020-03-01\t\t840539006\r\n2020-03-02\t2020-03-09\t1\r\n")
    rows = sorted(read_tsv(spark, str(path), ["start", "stop", "code"]).collect(), key=lambda r: r.line_no)
    assert [(r.start, r.stop, r.code, r.line_no) for r in rows] == [
        ("2020-03-01", "", "840539006", 2),
        ("2020-03-02", "2020-03-09", "1", 3),
    ]


def test_completion_feed_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "transaction_updates_00001.csv"
    path.write_bytes("﻿txn_id,accm_txn_complete_time\r\ne1,2020-01-01 10:00:00.000\r\ne2,pending\r\n".encode("utf-8"))
    rows = sorted(read_completions(spark, str(path)).collect(), key=lambda r: r.line_no)
    assert [(r.txn_id, r.accm_txn_complete_time, r.line_no) for r in rows] == [
        ("e1", "2020-01-01 10:00:00.000", 2),
        ("e2", "pending", 3),
    ]
