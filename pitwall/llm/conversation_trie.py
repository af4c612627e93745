"""The prefix trie of conversations, from digests of fixed-length blocks of turns.

Conversations that begin with the same turns share the work of those turns.
Each conversation is cut into blocks of a few turns, and a block's digest says
whether two conversations agree on all of them.  Conversations are first
grouped by successive blocks; a block that all conversations of a group go on
with needs no closer look, as each of its turns is one node with the group's
members.  Only where a group goes on with different blocks are the turns
inside compared, one representative for each distinct block.

A subtree's figures need no walk over the tree: every node is counted at its
smallest member, and a conversation adds what it counts to each node it passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.groups import join_groups
from pitwall.operators.positions import group_position
from pitwall.session import materialize

#: Blocks of a conversation whose running figures are computed together.
STRETCH = 4096
NODE = ["depth", "high", "low"]
PARENT = ["parent_depth", "parent_high", "parent_low"]


def _before(rows: DataFrame, step: Column, figures: dict[str, tuple]) -> DataFrame:
    """Each row with what its conversation's rows before it (by ``step``) amount to.

    ``figures`` maps a new column to an aggregate function and its column.
    Stretches of a long conversation are run through apart and carried over.
    """
    rows = rows.withColumns({"_step": step, "_stretch": F.floor(step / STRETCH)})
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "_stretch").orderBy("_step").rowsBetween(*earlier)
    across = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(*earlier)
    stretches = rows.groupBy("conv_id", "_stretch").agg(*[f(c).alias(n) for n, (f, c) in figures.items()])
    carried = stretches.select("conv_id", "_stretch", *[f(n).over(across).alias(f"_{n}") for n, (f, _) in figures.items()])
    carried = carried.where(F.col(f"_{next(iter(figures))}").isNotNull())
    rows = rows.withColumns({n: f(c).over(inside) for n, (f, c) in figures.items()})
    both = {n: (Column.bitwiseXOR if f is F.bit_xor else Column.__add__)(_zero(n), _zero(f"_{n}")) for n, (f, _) in figures.items()}
    return rows.join(carried, ["conv_id", "_stretch"], "left").withColumns(both).drop("_step", "_stretch", *[f"_{n}" for n in figures])


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast("long"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; rows come sorted by node and id, so only one hash is open."""
    node, digest, out = None, None, []
    for batch in batches:
        for depth, high, low, name in zip(*[c.to_pylist() for c in batch.columns]):
            if node == (depth, high, low):
                digest.update(b",%d" % name)
            else:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = (depth, high, low), hashlib.sha256(b"%d" % name)
        if len(out) > 10_000:
            yield _digest_rows(out)
            out = []
    yield _digest_rows(out + [(*node, digest.hexdigest())] if node else out)


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*NODE, "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 8) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one that all conversations share.

    ``turns`` has ``conv_id``, ``turn`` (of any type that sorts; NULL first),
    ``role`` and ``text``, where NULL reads as empty; turns with the same
    number are put in an order of their own, and repeated rows are turns too.
    ``conversations`` may name conversations without a turn.  An empty table
    has no node, and rows without ``conv_id`` play no part.

    A node has its smallest member (``conv_id``), ``depth``, its parent's
    smallest member, its members (``n_convs``), its ``n_children``, the
    childless nodes at or below it (``n_leaves``), the words that its members
    and those of the nodes below share with an earlier one (``saved_tokens``)
    and a digest of the members that end with it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(role, text).alias("high"),
        F.xxhash64(F.lit(1), role, text).alias("low"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    placed = materialize(
        group_position(said, ["conv_id"], ["turn", "high", "low"], "place").select(
            "conv_id",
            "place",
            F.floor(F.col("place") / block).alias("block"),
            # digests of a turn at its place; those of a sequence are combined by exclusive or
            F.xxhash64("place", "high").alias("high"),
            F.xxhash64("place", "low").alias("low"),
            "words",
        )
    )
    sums = [F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low")]
    blocks = placed.groupBy("conv_id", "block").agg(*sums, F.count("*").alias("turns"))
    blocks = materialize(_before(blocks, F.col("block"), {"from_high": (F.bit_xor, "high"), "from_low": (F.bit_xor, "low")}))

    # conversations that agree up to and including a block, each group named by its smallest member
    start = ["block", "from_high", "from_low"]
    alike = blocks.groupBy(*start, "high", "low").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    alike = materialize(alike)
    lone = alike.groupBy(*start).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).where("n = 1")
    groups = alike.drop("high", "low").join(lone.select("conv_id", "block", F.lit(True).alias("lone")), ["conv_id", "block"], "left")
    so_far = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    steps = placed.join(groups, ["conv_id", "block"]).withColumns(
        {f"to_{x}": F.bit_xor(x).over(so_far).bitwiseXOR(F.col(f"from_{x}")) for x in ("high", "low")}
    )
    steps = materialize(
        steps.select(
            "conv_id",
            "block",
            F.coalesce("lone", F.lit(False)).alias("lone"),
            "n_convs",
            "words",
            (F.col("place") + 1).alias("depth"),
            F.col("place").alias("parent_depth"),
            *[F.col(f"to_{x}").bitwiseXOR(F.col(x)).alias(f"parent_{x}") for x in ("high", "low")],
            *[F.col(f"to_{x}").alias(x) for x in ("high", "low")],
        )
    )

    def refine(rows: DataFrame, **figures) -> DataFrame:
        """Figures of each node: as they stand where siblings agree, else put together turn by turn."""
        apart = rows.where(~F.col("lone")).groupBy(*NODE).agg(*[f(c).alias(c) for c, f in figures.items()])
        return rows.where("lone").select(*NODE, *figures).unionByName(apart)

    nodes = refine(steps, **{p: F.min for p in PARENT}, n_convs=F.sum, conv_id=F.min, words=F.max)
    ends = blocks.groupBy("conv_id").agg(*sums, F.sum("turns").alias("depth"))
    everyone = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select(F.col("conv_id").cast("long")))
    ends = everyone.where(F.col("conv_id").isNotNull()).distinct().join(ends, "conv_id", "left")
    ends = materialize(ends.select("conv_id", *[_zero(c).alias(c) for c in NODE]))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.withColumns({c: zero for c in [*NODE, "words"]} | {c: none for c in PARENT})
    children = nodes.groupBy(*PARENT).agg(F.count("*").alias("n_children")).withColumnsRenamed(dict(zip(PARENT, NODE)))
    nodes = materialize(
        nodes.unionByName(root)
        .join(children, NODE, "left")
        .withColumns({"n_children": _zero("n_children"), "saved": (F.col("n_convs") - 1) * F.col("words")})
    )

    # what each conversation counts, at the nodes whose smallest member it is
    own = nodes.where("depth > 0").select("conv_id", "depth", "saved", (F.col("n_children") == 0).cast("long").alias("leaf"))
    per_block = own.groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block")).agg(
        F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")
    )
    counted = blocks.join(per_block, ["conv_id", "block"], "left")
    deeper = _before(counted, -F.col("block"), {"saved_below": (F.sum, "saved"), "leaf_below": (F.sum, "leaf")})
    deeper = deeper.groupBy(*start, "high", "low").agg(
        F.min("conv_id").alias("conv_id"), F.sum("saved_below").alias("saved_below"), F.sum("leaf_below").alias("leaf_below")
    )
    from_here = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(0, Window.unboundedFollowing)
    passed = (
        steps.select("conv_id", "block", "lone", *NODE)
        .join(deeper.select("conv_id", "block", "saved_below", "leaf_below"), ["conv_id", "block"])
        .join(own, ["conv_id", "depth"], "left")
        .withColumns(
            {
                "saved_tokens": F.col("saved_below") + F.sum(_zero("saved")).over(from_here),
                "n_leaves": F.col("leaf_below") + F.sum(_zero("leaf")).over(from_here),
            }
        )
    )
    subtrees = refine(passed, saved_tokens=F.sum, n_leaves=F.sum).unionByName(
        own.agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves")).withColumns({c: zero for c in NODE})
    )
    digests = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    digests = digests.mapInArrow(_digest_ids, "depth long, high long, low long, ends_sha256 string")
    found = materialize(nodes.join(subtrees, NODE, "left").join(digests, NODE, "left"))

    parents = found.where("n_children > 0").select(
        *[F.col(c).alias(p) for c, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("size")
    )
    below = join_groups(found.where("depth > 0"), parents, PARENT, "size")
    return below.unionByName(found.where("depth = 0").withColumn("parent_conv_id", none)).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
        _zero("saved_tokens").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
