"""Even shards that keep linked documents together, by balanced label propagation in DataFrame joins."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm.tables import documents, saved

SHARDS = 16
PASSES = 8
SALTS = 256  # parts of a shard that rows are numbered in


def propagated(groups: DataFrame, room: list[int], passes: int = PASSES) -> DataFrame:
    """``(link, shard)``: where links move as a whole; those that no shard can hold any more are left out.

    ``groups`` has a row per link and starting shard with the number of rows
    ``n`` there and ``members`` in all; ``room`` is the number of rows that each
    shard can take. Each pass draws a link to the shard where most of its rows
    are, among those that can still hold all of it, and only if there is none to
    a random one with room. If more rows want to enter a shard than it has room
    for, larger links go first, and of similar ones a random part; the others
    wait for the next pass. So no pass separates rows that were together.
    """
    room = list(room)
    waiting = groups.select("link", "members").distinct()
    placed = None
    for turn in range(passes):
        near = waiting.select("link").join(groups, "link").where(F.col("members") <= _of(room, F.col("start")))
        near = near.groupBy("link").agg(F.max_by("start", F.struct("n", F.xxhash64("link", "start"))).alias("near"))
        goal = F.coalesce("near", _drawn(room, turn)).alias("goal")
        waiting = waiting.join(near, "link", "left").select("link", "members", goal)
        kind = F.length(F.bin("members"))  # links of a kind differ in size by less than two times
        dice = F.pmod(F.xxhash64("link", F.lit(-turn - 1)), F.lit(SALTS)).cast("int")
        waiting = saved(waiting.withColumns({"kind": kind, "dice": dice}), "waiting-links")
        wanted = waiting.where("goal is not null").groupBy("goal", "kind", "dice").agg(F.sum("members").alias("n"))
        wanted = sorted(wanted.collect(), key=lambda r: (r.goal, -r.kind, r.dice))  # bounded by shards, kinds and SALTS
        kinds = max((r.kind for r in wanted), default=0) + 1
        entering = [SALTS] * (len(room) * kinds)  # the first value of the dice that has to wait
        for r in wanted:
            at = r.goal * kinds + r.kind
            if r.dice < entering[at] and r.n <= room[r.goal]:
                room[r.goal] -= r.n
            else:
                entering[at] = min(entering[at], r.dice)
        enters = F.col("goal").isNotNull() & (F.col("dice") < _of(entering, F.col("goal") * kinds + F.col("kind")))
        entered = waiting.where(enters).select("link", F.col("goal").alias("shard"))
        placed = entered if placed is None else placed.unionByName(entered)
        waiting = waiting.where(~F.coalesce(enters, F.lit(False)))
        if waiting.isEmpty():
            break
    return placed


def _drawn(room: list[int], turn: int):
    """A random shard among those that can hold the whole link, in proportion to their room."""
    draws = [F.lit(None).cast("struct<wait:double,shard:int>")]
    for shard, free in enumerate(room):
        if free > 1:
            chance = (F.pmod(F.xxhash64("link", F.lit(turn), F.lit(shard)), F.lit(1 << 40)) + 1) / float(1 << 40)
            wait = F.struct((-F.log(chance) / free).alias("wait"), F.lit(shard).alias("shard"))
            draws.append(F.when(F.col("members") <= free, wait))
    return F.array_min(F.array(*draws))["shard"]


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row's shard and slot, with row counts of shards at most one apart.

    Rows with equal texts are linked. They start in the shard that the hash of
    their id and row gives and move together by label propagation; rows without
    a link fill what is left. A link with more rows than a shard holds takes as
    many shards as it needs, before the others move. Where a shard still has too
    many rows, the last ones, unlinked first, fill the free slots of others;
    rows of a link that moved as a whole stay. Null texts are not linked.
    Slots are numbered from 0 in each shard without gaps. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = saved(rows.withColumn("start", F.pmod(F.xxhash64("doc_id", "row"), F.lit(shards)).cast("int")), "shard-rows")
    total = rows.count()
    groups = rows.where("link is not null").groupBy("link", "start").agg(F.count("*").alias("n"))
    members = groups.groupBy("link").agg(F.sum("n").alias("members")).where("members > 1")
    groups = saved(groups.join(members, "link"), "links")
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    most = max(quota)
    large = groups.where(F.col("members") > most).select("link", "members").distinct()
    large = sorted((r.link, r.members) for r in large.collect())  # fewer than there are shards
    # Large links lie end to end over the first shards.
    ends = list(accumulate((n for _, n in large), initial=0))
    room = [max(0, quota[s] - min(most, max(0, ends[-1] - s * most))) for s in range(shards)]
    placed = propagated(groups.where(F.col("members") <= most), room)
    placed = groups.select("link", "start", "members").join(placed, "link", "left")

    dice = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(1 << 20)) / float(1 << 20)
    spread = F.lit(None).cast("int")
    for (link, n), begin in zip(large, ends):
        spread = F.when(F.col("link") == link, F.floor((dice * n + begin) / most).cast("int")).otherwise(spread)
    # A large link is numbered in all parts of its shard, a small one in one part.
    by_row = F.coalesce(F.col("members") * shards * SALTS > total, F.lit(True))
    rows = rows.join(placed, ["link", "start"], "left").select(
        "doc_id",
        "size",
        "text_crc32",
        "row",
        F.coalesce("shard", spread, "start").alias("shard"),
        # Whole links, then rows of split ones, then rows without a link.
        F.when(F.col("members").isNull(), 2).when(F.col("shard").isNull(), 1).otherwise(0).alias("order"),
        F.pmod(F.when(by_row, F.xxhash64("row")).otherwise(F.xxhash64("link")), F.lit(SALTS)).alias("salt"),
    )
    rows = saved(rows, "placed-rows")
    part = ["shard", "order", "salt"]
    before = Window.partitionBy("shard").orderBy("order", "salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(part).agg(F.count("*").alias("n"))  # at most shards * 3 * SALTS rows
    offsets = counts.select(*part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy(part).orderBy("row")) - 1
    rows = rows.withColumn("number", number).join(F.broadcast(offsets), part)
    rows = rows.withColumn("place", F.col("offset") + F.col("number"))

    held = {r.shard: r.n for r in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    spare, free, moved, gaps = [], [], 0, 0
    for s in range(shards):
        spare.append(moved - quota[s])  # turns a place past the quota into a number among all rows that move
        moved += max(0, held.get(s, 0) - quota[s])
        free.append(gaps)
        gaps += max(0, quota[s] - held.get(s, 0))
    moves = F.col("place") >= _of(quota, F.col("shard"))
    rank = F.col("place") + _of(spare, F.col("shard"))
    goal = F.lit(0)
    for s in range(shards):
        if quota[s] > held.get(s, 0):
            goal = F.when(rank >= free[s], F.lit(s)).otherwise(goal)
    slot = rank - _of(free, goal) + _of([held.get(s, 0) for s in range(shards)], goal)
    return rows.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.when(moves, goal).otherwise(F.col("shard")).alias("shard"),
        F.when(moves, slot).otherwise(F.col("place")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _of(values: list[int], shard):
    """The value for a shard."""
    return F.get(F.array(*(F.lit(v).cast("long") for v in values)), shard)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    return balanced_shards(documents(spark, folder))
