"""Record linkage: records of one person that share no number, found by fields that contain mistakes.

The weights follow Fellegi and Sunter. For each field, what counts is how much likelier an outcome (same,
close, different) is for two records of one person than for two people. How often two people agree by chance
is measured on the records themselves, so an equal birth date says more than an equal first name.
"""

from __future__ import annotations

from itertools import combinations
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.session import checkpoint_root

# How often a field is the same, close or different in two records of one person. People marry and move, but
# keep their first names and birth dates.
ONE_PERSON = {
    "first": (0.6, 0.395, 0.005),
    "last": (0.6, 0.35, 0.05),
    "birthdate": (0.6, 0.395, 0.005),
    "address": (0.6, 0.3, 0.1),
}
NEIGHBOURS = 30  # about as many values are one typing mistake away from a value as chance agreement needs
# A common last name and address don't point to one person, but to one household: the odds that two of its
# records are one person's, and how often two of its people share a birth date.
ONE_OF_HOUSEHOLD = 0.5
TWINS = 0.01
END = 6  # characters: a single mistake leaves the first or the last six of an address alone


def _typed(field: str) -> Column:
    """A field as compared: lower case, single spaces, NULL if empty."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(F.col(field).cast("string")), r"\s+", " ")), F.lit(""))


def _keys() -> Column:
    """What two records must share to be compared: two fields, one of them the address or an end of it.

    Records with mistakes in any two fields still share a key. Two missing values can share one as well,
    as long as the rest of the key is there.
    """
    field = lambda name: F.col(f"fields.{name}")
    key = lambda *parts: F.when(sum(p.isNull().cast("int") for p in parts) < 2, F.xxhash64(*[F.coalesce(p, F.lit("")) for p in parts]))
    others = [f for f in ONE_PERSON if f != "address"]
    ends = [F.left(field("address"), F.lit(END)), F.right(field("address"), F.lit(END))]
    return F.array(
        *[key(field("address"), field(f)) for f in others], *[key(end, field(a), field(b)) for a, b in combinations(others, 2) for end in ends]
    )


def _close(a: Column, b: Column) -> Column:
    """One character replaced, dropped or added, or two neighbours swapped."""
    letters = lambda c: F.array_sort(F.split(c, ""))
    edits = F.levenshtein(a, b, 2)
    return (edits == 1) | ((edits == 2) & (letters(a) == letters(b)))


def chance_agreement(people: DataFrame) -> dict[str, float]:
    """How often two of the records agree in each field by chance, from the number of records of each value."""
    values = people.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"fields.{f}").alias("value")) for f in ONE_PERSON])).alias("v"))
    counts = values.where("v.value is not null").groupBy("v.field", "v.value").agg(F.count("*").cast("double").alias("n"))
    pairs = counts.groupBy("field").agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("same"), F.sum("n").alias("n"))
    return {r.field: max(r.same, 1.0) / max(r.n * (r.n - 1), 1.0) for r in pairs.collect()}


def link_records(records: DataFrame, key: str = "id", least: float = 0.5) -> DataFrame:
    """Pairs of records judged to be of one person, each pair once.

    ``records`` has a unique ``key`` and the columns first, last, birthdate and address; others aren't looked
    at. Returns left_id (the lower key), right_id and score, the probability that the two are one person, for
    scores of at least ``least``. A missing value speaks neither for nor against a pair. Records without a key
    are left out.

    Only records that share a blocking key meet, and a pair is formed at the first key that it shares. All keys
    join at least two fields, so the people of one house or one common name aren't all paired.
    """
    people = records.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.struct(*[_typed(f).alias(f) for f in ONE_PERSON]).alias("fields"))
    checkpoint_root(records.sparkSession)
    people = people.withColumn("keys", _keys()).checkpoint()  # read four times from here on
    chance, count = chance_agreement(people), people.count()
    keyed = people.select("*", F.posexplode("keys").alias("at", "k")).where("k is not null")
    a, b = keyed.alias("a"), keyed.alias("b")
    shared = F.array_position(F.zip_with("a.keys", "b.keys", lambda x, y: F.coalesce(x == y, F.lit(False))), True)
    met = a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.at") == F.col("b.at")) & (F.col("a.id") < F.col("b.id")) & (shared == F.col("a.at") + 1))
    alike, weight = {}, {}
    for field, (same, close, different) in ONE_PERSON.items():
        x, y = F.col(f"a.fields.{field}"), F.col(f"b.fields.{field}")
        by_chance = chance.get(field, 1.0)
        near = min(NEIGHBOURS * by_chance, 0.1)
        alike[field] = F.coalesce((x == y) | _close(x, y), F.lit(False))
        said = F.when(x == y, log2(same / by_chance)).when(_close(x, y), log2(close / near)).otherwise(log2(different))
        weight[field] = F.when(x.isNull() | y.isNull(), 0.0).otherwise(said)
    strangers = sum(weight.values(), F.lit(-log2(max(count, 2))))  # about one partner for each record
    household = F.lit(log2(ONE_OF_HOUSEHOLD)) + weight["first"] + F.least(weight["birthdate"], F.lit(log2(ONE_PERSON["birthdate"][0] / TWINS)))
    evidence = F.when(alike["last"] & alike["address"], household).otherwise(strangers)
    scored = met.select(F.col("a.id").alias("left_id"), F.col("b.id").alias("right_id"), (1 / (1 + F.pow(F.lit(2.0), -evidence))).alias("score"))
    return scored.where(F.col("score") >= least)
