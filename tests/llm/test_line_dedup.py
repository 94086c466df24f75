import random
import time

from pyspark.sql import functions as F

from wardhouse.llm.line_dedup import drop_repeated_lines


def test_later_copies_of_a_passage_go(spark, docs_of):
    rng = random.Random(7)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    passages = [[line(60)], [line(9) for _ in range(7)], [line(20), line(5), line(30)]]
    short, common = [line(10), line(10)], line(4)
    texts, want = [], []
    for i in range(60):
        lines, kept, removed = [], [], 0
        for block in rng.sample([0, 1, 2, 3, 4], 3):
            own = passages[block] if block < 3 else short if block == 3 else [common]
            around = [line(12), ""]
            lines += around + own
            seen = block < 3 and any("\n".join(own) in t for t in texts)
            kept += around + ([] if seen else own)
            removed += len(own) if seen else 0
        texts.append("\n".join(lines))
        want.append(("\n".join(kept), removed))
    rows = drop_repeated_lines(docs_of(texts).withColumn("n_lines", F.lit("x")).withColumn("id", F.lit(1))).collect()
    assert len(rows) == 60
    assert {r.doc_id: (r.text, r.n_removed) for r in rows} == dict(enumerate(want))


def test_odd_rows(spark, docs_of):
    run = " ".join(["w"] * 60)
    texts = [None, "", "\n\n", run, run, f"{run}\n{run}", "a\n" * 3000]
    rows = {r.doc_id: r for r in drop_repeated_lines(docs_of(texts)).collect()}
    assert [rows[i].text for i in range(6)] == [None, "", "\n\n", run, "", ""]
    assert rows[6].n_lines == 3000 and rows[6].n_removed >= 2900 and rows[6].text.startswith("a\n")
    assert drop_repeated_lines(docs_of([])).count() == 0


def test_passages_go_whichever_earlier_document_holds_them(spark, docs_of):
    """The first document to share a passage's lines may hold only a part of it."""
    texts, want = [], []
    for case in range(12):  # other words give other hashes
        line = lambda name, n=30: " ".join(f"{name}{case}w{i}" for i in range(n))
        x, y, end = line("x"), line("y"), line("end", 5)
        texts += [f"{x}\n{line('z')}", *(f"{line(f'own{i}')}\n{x}\n{y}" for i in range(5))]
        want += [*texts[-6:-4], *(line(f"own{i}") for i in range(1, 5))]
        # A longer passage that only the second of two earlier documents holds whole.
        texts += [f"{line('a')}\n{line('b')}", f"{line('a')}\n{line('b')}\n{end}", f"{line('c')}\n{line('a')}\n{line('b')}\n{end}"]
        want += [texts[-3], end, line("c")]
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs_of(texts)).collect()} == dict(enumerate(want))


def test_very_long_texts_take_time_in_proportion(spark, docs_of):
    text = "\n".join(str(i) for i in range(1_000_000))
    began = time.time()
    rows = {r.doc_id: r for r in drop_repeated_lines(docs_of([text, text])).collect()}
    assert time.time() - began < 60
    assert rows[0].text == text and (rows[1].text, rows[1].n_removed) == ("", 1_000_000)
