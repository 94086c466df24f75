"""Linking of made-up records that share no number."""

from wardhouse.operators.linkage import link_records

COLUMNS = "id string, first string, last string, birthdate string, address string, first_seen string"


def linked(spark, rows):
    found = link_records(spark.createDataFrame([(*row, "extra") for row in rows], COLUMNS)).collect()
    assert all(r.left_id < r.right_id and 0.5 <= r.score <= 1 for r in found)
    pairs = [(r.left_id, r.right_id) for r in found]
    assert len(pairs) == len(set(pairs))
    return set(pairs)


def test_mistakes_in_two_fields_and_missing_values(spark):
    others = [(f"z{i}", f"name{i * 7919}", f"family{i * 104729}", f"19{i % 90 + 10}-0{i % 9 + 1}-1{i % 10}", f"{i * 31} road {i}") for i in range(200)]
    rows = [
        ("a1", "Martha", "Lindgren", "1950-04-17", "12 Harbour Street"),
        ("a2", "Marhta", " LINDGREN", "1950-04-17", "12 Harbor Street"),  # a swap and a dropped letter
        ("b1", "Oskar", "Brandt", "1961-11-02", "7 Mill Lane, Flat 3"),
        ("b2", "Oskar", "Brand", "1961-11-12", "7  Mill Lane, Flat 3"),
        ("c1", None, "Okafor", "1988-06-30", "450 Station Road"),
        ("c2", "", "Okafor", "1989-06-30", "45 Station Road"),  # no first name in either
        ("d1", "Peter", "Sommer", "1940-01-09", "88 Garden Way"),
        ("d2", "Laura", "Sommer", "1975-08-21", "88 Garden Way"),  # one house, two people
        ("f1", "Ida", "Falk", "2001-05-05", "3 Church Hill Road"),
        ("f2", "Ruben", "Falk", "2001-05-05", "3 Church Hill Road"),  # twins
        ("e1", None, None, None, None),
        ("e2", None, None, None, None),
        (None, "Oskar", "Brandt", "1961-11-02", "7 Mill Lane, Flat 3"),
    ]
    assert linked(spark, rows + others) == {("a1", "a2"), ("b1", "b2"), ("c1", "c2")}


def test_no_records(spark):
    assert linked(spark, []) == set()
