"""Shards of equal size that keep linked documents together: balanced label propagation.

Documents are linked when they hold the same value, such as a digest of their text. Each starts in
a shard of its own hash. In every round each group asks to move its members to the shard that holds
most of them, and shards grant what their quota leaves room for. Rounds end when nothing moves.
Documents without links then fill every shard to its exact quota.

A group is one row with a count per shard, however many documents it has, so a group that holds a
third of all documents costs no more than any other and spreads over as few shards as it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.session import checkpoint_root

#: Requests to a shard are granted bucket by bucket, so no task has to line up all of them.
BUCKETS = 256
#: About how many documents are numbered together in one task.
RUN = 100_000


def literal(values: list[int]) -> str:
    """A SQL array of whole numbers, one for each shard."""
    return f"array({', '.join(f'{v}L' for v in values)})"


def propagate(groups: DataFrame, quota: int, shards: int) -> DataFrame:
    """Move the members of each group towards one shard, within quotas, until nothing moves.

    ``groups`` has ``link`` and ``cells``, an array of (n, tie, shard): n members are in that shard,
    and of equal cells the one with the larger tie attracts. Members only ever move from a smaller
    cell to a larger one of their group, so the rounds end.
    """
    groups, turn = groups.checkpoint(), 0
    per_shard = lambda cells: {r["shard"]: r["n"] for r in cells.groupBy("c.shard").agg(F.sum("c.n").alias("n")).collect()}
    while True:
        load = per_shard(groups.select(F.explode("cells").alias("c")))
        room = [int(turn == 0 or 50 * load.get(s, 0) < 49 * quota) for s in range(shards)]  # nearly full is full
        asked = groups.withColumn("to", F.expr(f"array_max(filter(cells, c -> {literal(room)}[c.shard] > 0))")).withColumns({
            "bucket": F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(BUCKETS)),
            "wish": F.expr("coalesce(reduce(filter(cells, c -> c < to), 0L, (total, c) -> total + c.n), 0L)"),
        })
        # Room in a shard: its quota, less its members, and more again by those that ask to leave.
        leave = per_shard(asked.select(F.explode(F.expr("filter(cells, c -> c < to)")).alias("c")))
        space = [max(0, quota - load.get(s, 0) + leave.get(s, 0)) for s in range(shards)]
        wishes = asked.where("wish > 0").groupBy(F.col("to.shard").alias("goal"), F.col("bucket").alias("turn")).agg(F.sum("wish").alias("wished"))
        until = F.sum("wished").over(Window.partitionBy("goal").orderBy("turn"))
        grants = wishes.withColumn("until", until).selectExpr("goal", "turn", f"greatest(0D, least(1D, ({literal(space)}[goal] - until + wished) / wished)) as share")
        moved = (
            asked.join(F.broadcast(grants), F.expr("wish > 0 and goal = to.shard and turn = bucket"), "left")
            .withColumn("asks", F.expr("transform(cells, c -> if(c < to and share > 0, c.n, 0L))"))
            .withColumn("until", F.expr("transform(asks, (n, i) -> reduce(slice(asks, 1, i + 1), 0L, (total, x) -> total + x))"))
            .withColumn("out", F.expr("zip_with(asks, until, (n, u) -> if(n > 0, floor(u * share + 1e-6) - floor((u - n) * share + 1e-6), 0L))"))
            .withColumn("moved", F.expr("reduce(out, 0L, (total, n) -> total + n)"))
            .withColumn("cells", F.expr("zip_with(cells, out, (c, n) -> named_struct('n', c.n - n + if(c = to, moved, 0L), 'tie', c.tie, 'shard', c.shard))"))
            .select("link", F.expr("filter(cells, c -> c.n > 0)").alias("cells"), "moved")
            .checkpoint()
        )
        groups, turn = moved.drop("moved"), turn + 1
        if moved.where("moved > 0").isEmpty():
            return groups


def balanced_shards(docs: DataFrame, link: str, shards: int = 40, key: str = "doc_id") -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by one at most.

    Documents with equal values of the column ``link`` are neighbours; a null links nothing. New
    columns: ``shard`` (0 to ``shards`` - 1) and ``slot``, which counts the documents of a shard
    from 0 without gaps. Input columns with these names are replaced, all others are passed on.
    Keys may be null or repeat. A group larger than a shard fills several. All columns are written
    to the checkpoint folder once, so pass on a key rather than long texts.
    """
    checkpoint_root(docs.sparkSession)
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*names).alias("row"), F.col(link).alias("link"), F.xxhash64(key, F.monotonically_increasing_id()).alias("draw")).checkpoint()
    total = rows.count()
    home = F.pmod("draw", F.lit(shards)).cast("int")
    cells = rows.where("link is not null").groupBy("link", home.alias("shard")).agg(F.count("*").alias("n"))
    groups = cells.groupBy("link").agg(F.collect_list(F.struct("n", F.hash("link", "shard").alias("tie"), "shard")).alias("cells"), F.sum("n").alias("size")).where("size > 1")
    homes = propagate(groups.drop("size"), -(-total // shards), shards)

    # A group that spans several shards is dealt out by its members' own hashes, cell by cell.
    homes = homes.withColumn("ends", F.expr("transform(cells, (c, i) -> reduce(slice(cells, 1, i + 1), 0L, (total, x) -> total + x.n))"))
    drawn = F.expr("pmod(shiftright(draw, 8), element_at(ends, -1))")
    chosen = F.expr("cells[size(filter(ends, e -> e <= drawn))].shard")
    placed = rows.join(homes, "link", "left").withColumn("drawn", drawn).select("row", "draw", F.coalesce(chosen, home).alias("home"), F.expr("if(cells is null, 2, if(size(cells) = 1, 0, 1))").alias("tier"))

    # Number the documents of each shard, whole groups first and single documents last: a run of them per task, then add up.
    runs = total // shards // RUN + 1
    placed = placed.withColumn("run", F.pmod(F.shiftright("draw", 16), F.lit(runs))).checkpoint()
    sizes = placed.groupBy("home", "tier", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("home").orderBy("tier", "run")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("home", "tier", "run").orderBy("draw")) - 1
    numbered = placed.withColumn("own", own).join(sizes.withColumn("before", before).drop("n"), ["home", "tier", "run"]).withColumn("place", F.col("before") + F.col("own"))

    # What exceeds a shard's quota goes, in order, to the places that are free in the others.
    held = {r["home"]: r["n"] for r in sizes.groupBy("home").agg(F.sum("n").alias("n")).collect()}
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    over, free = [0], [0]
    for s in range(shards):
        over.append(over[-1] + max(0, held.get(s, 0) - quota[s]))
        free.append(free[-1] + max(0, quota[s] - held.get(s, 0)))
    full, queue, gaps, filled = (literal(x) for x in (quota, over, free, [held.get(s, 0) for s in range(shards)]))
    return (
        numbered.withColumn("extra", F.expr(f"if(place >= {full}[home], {queue}[home] + place - {full}[home], null)"))
        .withColumn("other", F.expr(f"size(filter({gaps}, g -> g <= extra)) - 1"))
        .select("row.*", F.expr("cast(if(extra is null, home, other) as int)").alias("shard"), F.expr(f"if(extra is null, place, {filled}[other] + extra - {gaps}[other])").alias("slot"))
    )


def document_shards(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of equal row counts that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest"))
    placed = balanced_shards(docs, "digest", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
