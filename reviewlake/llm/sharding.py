"""Deal documents over shards of equal size, keeping linked documents together.

Balanced label propagation: documents start anywhere, and in each round those that are linked move
to the shard where most of their neighbours are, as far as that shard's quota allows. Full shards
exchange documents. What remains uneven is then settled with documents that have no links. Only
DataFrame functions are used.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.tables import Workspace, in_order, with_positions

SHARDS = 24
SETTLED = 0.001  # rounds end when they move no larger share of the linked documents


def admitted_shares(flows: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The share of those who want to move to each shard that can be let in.

    ``flows[i, j]`` documents want to go from shard i to shard j. A shard has place for ``room``
    more and for as many as leave it, so full shards can still exchange documents. Everyone is
    admitted at first, and shares are then lowered until no shard gets more than it has place for.
    """
    share = np.ones(len(room))
    wanted = np.maximum(flows.sum(axis=0), 1)
    while True:
        lowered = np.minimum(share, (room + flows @ share) / wanted)
        if (share - lowered).max(initial=0) < 1e-4:
            return lowered
        share = lowered


def propagate_labels(
    workspace: Workspace, blocks: DataFrame, shards: int, capacity: int, links: DataFrame | None = None
) -> DataFrame:
    """Move blocks of linked documents until each group sits together or quotas stop it.

    A row of ``blocks`` stands for the ``n`` documents of one ``group`` that started in the shard
    ``home``; they move as one, to ``shard``. A group is drawn to the shard that holds most of it
    and of the groups it is linked to: ``links`` has ``group``, ``neighbour`` and ``weight``, in
    both directions. Every other round looks only at shards with room left, which lets groups
    settle for another shard when the first one stays full. If more ask for a place than there
    is, a share of them, picked by hash, is let in. Only sums per pair of shards leave the tasks.
    """
    blocks = workspace.save(blocks.withColumn("shard", F.col("home")), "blocks-0")
    total = blocks.agg(F.sum("n")).first()[0] or 0
    turn = saved = quiet = 0
    while total and quiet < 2:
        turn += 1
        held = blocks.groupBy("group", "shard").agg(F.sum("n").cast("double").alias("rows"))
        load = {row["shard"]: row["rows"] for row in held.groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
        room = np.array([max(capacity - load.get(s, 0), 0) for s in range(shards)])
        turns_to = held
        if links is not None:
            around = links.join(held.withColumnRenamed("group", "neighbour"), "neighbour")
            pulled = around.select("group", "shard", (F.col("rows") * F.col("weight")).alias("rows"))
            turns_to = held.union(pulled).groupBy("group", "shard").agg(F.sum("rows").alias("rows"))
        pull = F.struct("rows", F.xxhash64("group", "shard").alias("draw"), "shard")
        free = F.lit(True) if turn % 2 else F.element_at(F.lit([bool(r > 0) for r in room]), F.col("shard") + 1)
        top = turns_to.where(free).groupBy("group").agg(F.max(pull).alias("top"))
        own = turns_to.select("group", "shard", pull.alias("own"))
        ahead = F.when(free, F.col("top") > F.col("own")).otherwise(F.col("top.rows") >= F.col("own.rows"))
        if links is not None:  # neighbours that moved at once would only change places
            ahead &= F.pmod(F.xxhash64(F.lit(turn), "group"), F.lit(2)) == 0
        asked = workspace.save(
            blocks.join(own, ["group", "shard"])
            .join(top, "group", "left")
            .withColumn("target", F.when(ahead, F.col("top.shard")))
            .drop("own", "top"),
            "asked",
        )
        flows = np.zeros((shards, shards))
        for row in asked.where("target IS NOT NULL").groupBy("shard", "target").agg(F.sum("n").alias("n")).collect():
            flows[row["shard"], row["target"]] = row["n"]
        share = admitted_shares(flows, room)
        if (flows @ share).sum() <= SETTLED * total:
            quiet += 1
            workspace.drop("asked")
            continue
        quiet = 0
        draw = F.pmod(F.xxhash64(F.lit(turn), "group", "home"), F.lit(1 << 20)) / (1 << 20)
        admitted = F.col("target").isNotNull() & (draw < F.element_at(F.lit(share.tolist()), F.col("target") + 1))
        moved = asked.withColumn("shard", F.when(admitted, F.col("target")).otherwise(F.col("shard"))).drop("target")
        blocks = workspace.save(moved, f"blocks-{turn}")
        workspace.drop("asked", f"blocks-{saved}")
        saved = turn
    return blocks


def _even_out(placed: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard and move the last ones of overfull shards to those with gaps.

    ``placed`` has ``shard`` and the row's ``position`` in an order by shard. Counts end up at
    most one apart, and ``slot`` has no gaps.
    """
    counted = {row["shard"]: row["count"] for row in placed.groupBy("shard").count().collect()}
    counts = [counted.get(s, 0) for s in range(shards)]
    total = sum(counts)
    fullest = sorted(range(shards), key=lambda s: -counts[s])[: total % shards]
    goals = [total // shards + (s in fullest) for s in range(shards)]
    starts, spare, gaps = [], [], []  # first position, first number among the movers, gaps to fill
    before = movers = filled = 0
    for s in range(shards):
        starts.append(before)
        spare.append(movers)
        before += counts[s]
        movers += max(counts[s] - goals[s], 0)
        if goals[s] > counts[s]:
            gaps.append((filled, filled + goals[s] - counts[s], s, counts[s]))
            filled += goals[s] - counts[s]

    def of_shard(values: list[int]) -> Column:
        return F.element_at(F.array(*(F.lit(v).cast("bigint") for v in values)), F.col("shard") + 1)

    place = F.col("position") - of_shard(starts)
    mover = of_shard(spare) + place - of_shard(goals)
    columns = ("low", "high", "shard", "first")
    gap_list = F.array(*(F.struct(*(F.lit(v).cast("bigint").alias(c) for v, c in zip(gap, columns))) for gap in gaps or [(0, 0, 0, 0)]))
    gap = F.filter(gap_list, lambda g: (F.col("_mover") >= g["low"]) & (F.col("_mover") < g["high"]))[0]
    return (
        placed.withColumn("_place", place)
        .withColumn("_mover", F.when(place >= of_shard(goals), mover))
        .withColumn("_gap", F.when(F.col("_mover").isNotNull(), gap))
        .withColumn("slot", F.coalesce(F.col("_gap.first") + F.col("_mover") - F.col("_gap.low"), F.col("_place")))
        .withColumn("shard", F.coalesce(F.col("_gap.shard"), F.col("shard")).cast("int"))
        .drop("_place", "_mover", "_gap", "position")
    )


def balanced_shards(
    workspace: Workspace, rows: DataFrame, group: str, shards: int = SHARDS, links: DataFrame | None = None
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's number in its shard, from 0) to ``rows``.

    Rows with the same value of ``group`` are linked; those with null are not linked to any. With
    ``links`` (``group``, ``neighbour``, ``weight``), so are rows of different groups. The
    shards' row counts are at most one apart. Groups stay whole as far as that allows; one that
    is larger than a shard fills several. Input columns named ``shard`` or ``slot`` are replaced.
    """
    kept = F.struct(*(rows[c] for c in rows.columns if c.lower() not in ("shard", "slot")))
    numbered = rows.select(kept.alias("kept"), F.col(group).alias("group"), F.monotonically_increasing_id().alias("id"))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    stored = workspace.save(numbered.withColumn("home", home), "rows")
    capacity = -(-stored.count() // shards)
    sizes = stored.where("group IS NOT NULL").groupBy("group", "home").agg(F.count("*").alias("n"))
    linked = sizes.groupBy("group").agg(F.sum("n").alias("all")).where("all > 1").select("group")
    if links is not None:
        links = workspace.save(links.where("group != neighbour"), "links")
        linked = linked.union(links.select("group")).distinct()
    blocks = propagate_labels(workspace, sizes.join(workspace.save(linked, "linked"), "group"), shards, capacity, links)
    settled = stored.join(blocks.select("group", "home", "shard"), ["group", "home"], "left").select(
        "kept", "group", "id", F.coalesce("shard", "home").alias("shard"), F.col("shard").isNull().alias("free")
    )
    # Rows without links come last in their shard, so they are the ones to be moved.
    order = [F.col(c) for c in ("shard", "free", "group", "id")]
    placed = with_positions(in_order(workspace, settled, order, "placed")).select("kept", "shard", "position")
    return _even_out(placed, shards).select("kept.*", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of as many rows each, copies of a text together.

    One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text, and 8), ``text_crc32``,
    ``law`` (``rows``: counts are at most one apart), ``shard``, ``slot`` and ``grown_shard``
    (always null: shards are not kept when their number grows).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(encoded) + 8).cast("long").alias("size"),
        F.crc32(encoded).alias("text_crc32"),
        F.md5("text").alias("digest"),
    )
    return balanced_shards(Workspace(spark, "sharding"), rows, "digest").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "digest",
    )
