"""A Merkle manifest of a dataset: one digest for all of it, and a proof for each document.

Every document is a leaf.  The leaves of one group (a language) form a tree in the order
of their ids: two consecutive nodes become their parent, a last odd one a parent by
itself, until one node is left, the group's subroot.  The subroots, ordered by group,
form the top tree in the same way; its last node is the root.  Whoever holds the root
can check any single document with that document's proof: the siblings of each node on
the way from its leaf to the root.

Trees are computed by time-forward processing.  Nodes are labelled by level and place
and handled in that order; each sends its digest ahead to its parent through a priority
queue.  A sweep in reverse order then sends each node the end of its children's proofs.
Across tasks, a shuffle that sorts by label is the queue: the leaves of a tree are dealt
into blocks, each block is one task's queue, and the blocks' own digests are the leaves
of the next pass.  So a tree may hold any share of the documents, and a task never holds
more than a block.

Digests are SHA-256 in lower-case hexadecimal, over digests taken as text.
"""

from __future__ import annotations

from heapq import heappop, heappush
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.storage import materialize
from listenlake.operators.placing import placed

FAN_OUT = 2

_SIBLINGS = pa.struct([("left", pa.string()), ("right", pa.string())])
_PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_text(proof: Column) -> Column:
    """All siblings of a proof, from the leaf to the root and from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; another leaf or another proof gives another root."""
    return F.aggregate(proof, leaf, lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def merkle_manifest(docs: DataFrame, value_cols: list[str], id_col: str = "doc_id", group_col: str = "lang",
                    keep: tuple[str, ...] = (), block_levels: int = 12) -> DataFrame:
    """Leaf, subroot, root and proof of every row, over the values of ``value_cols``.

    Returns (id_col, leaf, subroot, root, proof) and the columns named in ``keep``.  A
    proof is an array from the leaf up, each item with the joined digests of the
    siblings left and right of the node, empty where there are none.  Rows without a
    group form a group of their own, which comes first, as do rows without an id within
    theirs.  Repeated ids and rows are leaves of their own, ordered by digest.  A task
    handles blocks of ``block_levels`` levels of a tree, one at a time.
    """
    leaves = docs.select(
        F.col(group_col).cast("string").alias("tree"),
        F.col(id_col).alias("id"),
        leaf_digest(*value_cols).alias("digest"),
        F.struct(F.lit(0).alias("none"), *keep).alias("kept"),
    )
    groups, subroots = _climb(placed(materialize(leaves, "leaves"), "tree", ["id", "digest"], size="size"), block_levels)
    # The top tree's leaves are the groups, in the order of their names.
    top = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    tops, root = _climb(placed(top, "tree", ["group"], size="size"), block_levels)

    last = root.select("tree", "place", F.col("digest").alias("top"), F.expr(f"CAST(array() AS {_PROOF})").alias("proof"))
    ends = _descend(tops, last, block_levels).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "proof"
    )
    return _descend(groups, ends, block_levels).select(
        F.col("id").alias(id_col),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        root.select(F.max("digest")).scalar().alias("root"),
        "proof",
        *[F.col("kept")[c].alias(c) for c in keep],
    )


def _climb(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The node tables of each pass, from the leaves up, and the last node of every tree."""
    span = FAN_OUT**levels
    passes = []
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while True:
        nodes = nodes.withColumn("block", F.expr(f"place div {span}"))
        passes.append(nodes)
        blocks = nodes.select("tree", "block", "place", "size", "digest").groupBy("tree", "block")
        nodes = materialize(
            blocks.applyInArrow(lambda b: _block_digest(b, levels), "tree string, place long, size long, digest string"), "nodes"
        )
        largest = -(-largest // span)
        if largest == 1:
            return passes, nodes


def _descend(passes: list[DataFrame], ends: DataFrame, levels: int) -> DataFrame:
    """The leaves of every tree with ``top`` and ``proof``, given those of its last node."""
    for nodes in reversed(passes):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        ends = (
            nodes.groupBy("tree", "block")
            .cogroup(ends.select("tree", "place", "top", "proof").groupBy("tree", "place"))
            .applyInArrow(lambda block, end: _block_proofs(block, end, levels), f"{schema}, top string, proof {_PROOF}")
        )
    return ends


def _node_digests(block: pa.Table, levels: int) -> dict[tuple[int, int], str]:
    """Digest of each node of a block by (level, place), in that order; the last one is the block's own."""
    size, height = block.column("size")[0].as_py(), 0
    while size > 1 and height < levels:
        size, height = -(-size // FAN_OUT), height + 1
    queue = [(0, place, 0, digest) for place, digest in zip(*(block.column(c).to_pylist() for c in ("place", "digest")))]
    found: dict[tuple[int, int], str] = {}
    while queue:
        level, place = queue[0][:2]
        received = []
        while queue and queue[0][:2] == (level, place):
            received.append(heappop(queue)[3])
        digest = sha256("".join(received).encode()).hexdigest() if level else received[0]
        found[level, place] = digest
        if level < height:
            heappush(queue, (level + 1, place // FAN_OUT, place, digest))
    return found


def _block_digest(block: pa.Table, levels: int) -> pa.Table:
    block = block.sort_by("place")
    size = -(-block.column("size")[0].as_py() // FAN_OUT**levels)
    own = list(_node_digests(block, levels).values())[-1]
    return pa.table({
        "tree": block.column("tree").slice(0, 1), "place": block.column("block").slice(0, 1),
        "size": pa.array([size], pa.int64()), "digest": pa.array([own]),
    })


def _block_proofs(block: pa.Table, end: pa.Table, levels: int) -> pa.Table:
    """A block's leaves with their proofs, given the proof of the block's own node."""
    block = block.sort_by("place")
    digests = _node_digests(block, levels)
    labels = list(digests)
    proofs = {labels[-1]: [(s["left"], s["right"]) for s in end.column("proof")[0].as_py()]}
    for level, place in reversed(labels):
        if not level:
            break
        rest = proofs.pop((level, place))
        children = [c for c in range(place * FAN_OUT, (place + 1) * FAN_OUT) if (level - 1, c) in digests]
        for child in children:
            left, right = ("".join(digests[level - 1, c] for c in side) for side in (
                [c for c in children if c < child], [c for c in children if c > child]))
            proofs[level - 1, child] = [(left, right), *rest]
    ordered = [proofs[0, place] for place in block.column("place").to_pylist()]
    flat = [s for proof in ordered for s in proof]
    siblings = pa.StructArray.from_arrays([pa.array([s[k] for s in flat], pa.string()) for k in (0, 1)], fields=list(_SIBLINGS))
    offsets = [0]
    for proof in ordered:
        offsets.append(offsets[-1] + len(proof))
    return block.append_column("top", pa.array([end.column("top")[0].as_py()] * len(block), pa.string())).append_column(
        "proof", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), siblings)
    )
