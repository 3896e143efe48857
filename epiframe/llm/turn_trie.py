"""The prefix trie of conversations: which openings they share, and how much text sharing them saves.

A node stands for a distinct sequence of first turns, the root for the empty
one. Nodes are named by two 64-bit hashes that follow from the parent's, so a
conversation's path needs no text after its first pass.

Sums over subtrees are rolled up in bands of depths. Inside a band every node
adds its values to its ancestors there, at most ``BAND`` of them. The topmost
nodes of all bands form a trie of their own, ``BAND`` times less deep, which
is rolled up the same way; their totals are then added to the band above. So
both the copies of a node and the rounds stay few, however deep the trie is.
Below the last node that several conversations share, a subtree is a plain
path whose sums are known, so only shared nodes take part.

Turns are ordered by ``turn`` with nulls first, turns of the same number by a
hash of their role and text. Null roles and texts count as empty. Repeated
rows are turns of their own. An empty table of conversations has no nodes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.session import run_dir

BAND = 8
#: Conversation ids whose texts are joined into one row before they are hashed in order.
BLOCK = 1000
SUMS = ["n_leaves", "saved_tokens"]


def paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation and prefix of its turns, the empty one included.

    ``members`` holds the conv_id of every conversation, ``turns`` columns
    conv_id, turn, role and text. ``key`` and ``up`` name the prefix and the
    one before it, ``size`` is the length of the last text, and ``last`` tells
    that the conversation ends there.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    own = turns.select("conv_id", F.lit(1).alias("kind"), "turn", F.xxhash64(role, text).alias("a"),
                       F.xxhash64(F.lit(7), text, role).alias("b"), F.length(text).cast("long").alias("size"))
    none = members.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).alias("turn"), F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("size"))
    in_order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = own.unionByName(none).select("conv_id", "size", "kind", "turn", "a", "b",
                                          (F.row_number().over(in_order) - 1).alias("depth"),
                                          F.lead("kind").over(in_order).isNull().alias("last"))
    # a turn's hashes depend on its place, so the exclusive or of them tells sequences apart
    x, y = (F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(F.lit(0).cast("long")) for c in ("a", "b"))
    keyed = placed.withColumns({"x": x, "y": y}).withColumns({"p": F.bit_xor("x").over(so_far), "q": F.bit_xor("y").over(so_far)})
    return keyed.select(
        "conv_id", "depth", "size", "last", F.struct("p", "q").alias("key"),
        F.when(F.col("depth") > 0, F.struct(F.col("p").bitwiseXOR(F.col("x")).alias("p"), F.col("q").bitwiseXOR(F.col("y")).alias("q"))).alias("up"))


def _with_ancestors(nodes: DataFrame) -> DataFrame:
    """Add ``above``, each node's up to ``BAND`` nearest ancestors, nearest first, by doubling what is known."""
    known = nodes.select("key", F.array_compact(F.array("up")).alias("above"))
    reach = 1
    while reach < BAND:
        further = known.select(F.col("key").alias("top"), F.col("above").alias("further"))
        known = (known.withColumn("top", F.when(F.size("above") == reach, F.get("above", F.lit(reach - 1))))
                 .join(further, "top", "left")
                 .select("key", F.concat("above", F.coalesce("further", F.slice("above", 1, 0))).alias("above")))
        reach *= 2
    return nodes.join(known, "key")


def roll_up(nodes: DataFrame) -> DataFrame:
    """Sums of each node's ``SUMS`` over its subtree; takes key, up, depth and the sums' own shares."""
    nodes = _with_ancestors(nodes).checkpoint()

    def passed_on(rows: DataFrame, to) -> DataFrame:
        return rows.select(F.explode(to).alias("key"), *SUMS)

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(*[F.sum(c).alias(c) for c in SUMS])

    inside = F.slice("above", F.lit(1), F.col("depth") % BAND)
    own = added(passed_on(nodes, F.concat(F.array("key"), inside)))
    if nodes.where(F.col("depth") >= BAND).isEmpty():
        return own
    own = own.checkpoint()
    tops = nodes.where(F.col("depth") % BAND == 0).drop(*SUMS).join(own, "key")
    totals = roll_up(tops.select("key", F.get("above", F.lit(BAND - 1)).alias("up"),
                                 (F.col("depth") / BAND).cast("int").alias("depth"), *SUMS))
    handed_up = passed_on(tops.select("key", "above").join(totals, "key"), F.col("above"))
    return added(own.unionByName(handed_up))


def hash_members(ends: DataFrame) -> DataFrame:
    """Per key the SHA-256 of its conversation ids, ascending and joined by commas.

    Ids stream through the hash in order, so a key with any number of them
    takes no more memory than one with few.
    """
    ids = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")))
    blocks = ends.groupBy("key", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(ids.alias("ids"))

    def digest(batches):
        import pyarrow as pa

        current, state = None, None
        for batch in batches:
            done = []
            for p, q, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (p, q) != current:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = (p, q), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip("pqh", row)) for row in done], schema)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip("pqh", (*current, state.hexdigest())))], schema)

    import pyarrow as pa

    schema = pa.schema([("p", pa.int64()), ("q", pa.int64()), ("h", pa.string())])
    return (blocks.repartition("key").sortWithinPartitions("key", "block").select("key.p", "key.q", "ids")
            .mapInArrow(digest, "p bigint, q bigint, h string").select(F.struct("p", "q").alias("key"), F.col("h").alias("ends_sha256")))


def build_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per node of the trie.

    ``conv_id`` is the smallest conversation that starts with the node's
    turns and ``n_convs`` their number; ``depth`` with ``conv_id`` names a
    node. ``n_leaves`` counts the childless nodes of its subtree, and
    ``saved_tokens`` the characters that storing the subtree's turns once saves.
    ``ends_sha256`` tells which conversations end here.
    """
    spark, root = turns.sparkSession, run_dir(turns.sparkSession, "turn-trie")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    steps = kept(paths(turns, members), "steps")
    nodes = kept(steps.groupBy("key", "up", "depth").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("size").alias("size"),
        F.bool_or("last").alias("ends")), "nodes")
    children = nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("key")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    shared = kept(nodes.where("n_convs > 1").join(children, "key", "left").select(
        "key", "up", "depth", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "conv_id",
        # a child with a single conversation leads to one leaf
        F.coalesce("lone", F.lit(1)).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), "shared")
    sums = roll_up(shared.select("key", "up", "depth", *SUMS))
    ends = hash_members(steps.where("last").select("key", "conv_id").join(shared.select("key"), "key", "left_semi"))
    whole = shared.select("key", "n_children").join(sums, "key").join(ends, "key", "left").withColumn("known", F.lit(True))
    parents = shared.select(F.col("key").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    lone = F.col("known").isNull()
    members_here = F.when(lone & F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return (nodes.join(whole, "key", "left").join(parents, "up", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("up").isNotNull(), F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(lone, (~F.col("ends")).cast("long")).otherwise(F.col("n_children")).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"), members_here.alias("ends_sha256")))
