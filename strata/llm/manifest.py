"""A Merkle tree over the documents of each source, with a witness for every document.

Documents are leaves in the order of their ids. Every three consecutive nodes
have a parent, up to one root per source and, over those, one root of the
whole dataset. A document's witness holds the siblings that lead from its leaf
to that root, so a copy of the document can be checked without the others.

Leaves are appended in aligned blocks. Each block keeps its open subtrees with
the partial witnesses of their leaves, and every sibling that is completed
later extends them. The roots of the blocks are appended in turn, until each
source has one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import new_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Stands for the node itself among its siblings in a step of a witness.
SELF = "_"
#: Levels that one task adds to a subtree; it then holds 3 ** LEVELS nodes at most.
LEVELS = 7


def leaf_of(fields: Sequence[str | Column]) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: str | Column, witness: str | Column) -> Column:
    """The root that a leaf and its witness lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.replace(step, F.lit(SELF), node), 256))


def siblings(witness: str | Column) -> Column:
    """All siblings of a witness end to end, from the leaf up and from left to right."""
    return F.replace(F.array_join(witness, ""), F.lit(SELF), F.lit(""))


class Subtrees:
    """The open subtrees of a block of leaves, and the witness of each leaf so far.

    A witness has one step per level: the digests of the siblings in their
    order, with ``SELF`` in the place of the leaf's own subtree.
    """

    def __init__(self, levels: int = LEVELS):
        self.levels = levels
        self.witnesses: list[list[str]] = []
        self.open: list[list[tuple[str, int]]] = [[] for _ in range(levels)]  # digest and first leaf

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._complete(0, leaf, len(self.witnesses) - 1)

    def _complete(self, level: int, digest: str, first: int) -> None:
        """A subtree is complete that holds all leaves from ``first`` on."""
        if level == self.levels:
            return
        run = self.open[level]
        for witness in self.witnesses[run[0][1] if run else first : first]:
            witness[-1] += digest
        step = "".join(d for d, _ in run) + SELF
        for witness in self.witnesses[first:]:
            witness.append(step)
        run.append((digest, first))
        if len(run) == 3:
            self._parent(level)

    def _parent(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        self._complete(level + 1, sha256("".join(d for d, _ in run).encode()).hexdigest(), run[0][1])

    def close(self, whole: bool) -> list[list[str]]:
        """End the last runs early; a ``whole`` tree ends where one node is left, others at the top level."""
        for level, run in enumerate(self.open):
            if whole and len(run) == 1 and not any(self.open[level + 1 :]):
                for witness in self.witnesses:
                    witness.pop()
                break
            if self.open[level]:
                self._parent(level)
        return self.witnesses


def _number(rows: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` and the tree's ``size``, without gathering a tree.

    Rows are ranged and numbered where they lie; only one row per tree and
    partition is summed up across partitions.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged.withColumn("at", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    stored = rows.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("at", 33))
    parts = stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        F.col("tree").alias("_tree"), F.col("part").alias("_part"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"),
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part"))
    placed = stored.join(parts, same).withColumn("position", F.col("at") + F.col("shift"))
    return placed.select(*rows.columns, "position", "size")


def _grow(nodes: DataFrame, folder: str, levels: int) -> tuple[DataFrame, DataFrame]:
    """Append ``nodes`` (tree, position, size, node, ...) in blocks.

    Gives them with their witnesses within the blocks, and the root of each tree
    (tree, node) or, for trees of several blocks, what is appended next.
    """
    span = 3**levels

    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        subtrees = Subtrees(levels)
        for node in block.column("node").to_pylist():
            subtrees.append(node)
        witnesses = subtrees.close(whole=block.column("size")[0].as_py() <= span)
        return block.drop_columns("block").append_column("witness", pa.array(witnesses, pa.list_(pa.string())))

    schema = T.StructType([*nodes.schema.fields, T.StructField("witness", T.ArrayType(T.StringType()))])
    blocks = nodes.withColumn("block", F.expr(f"position div {span}")).groupBy("tree", "block")
    blocks.applyInArrow(append, schema).write.option("compression", "zstd").parquet(folder)
    grown = nodes.sparkSession.read.parquet(folder)
    roots = grown.where(F.col("position") % span == 0).select(
        "tree", F.expr(f"position div {span}").alias("position"), F.ceil(F.col("size") / span).alias("size"),
        fold("node", "witness").alias("node"),
    )
    return grown, roots


def _with_roots(nodes: DataFrame, folder: str, levels: int, top: bool = False) -> DataFrame:
    """``nodes`` with their ``witness`` up to the root, the ``subroot`` of their tree and the ``root`` of all trees."""
    grown, above = _grow(nodes, f"{folder}/nodes", levels)
    if above.where("size > 1").isEmpty():
        if top:
            above = above.select("tree", "position", F.array().cast("array<string>").alias("witness"), F.col("node").alias("root"))
        else:
            # Each tree has one node left; these are the leaves of the tree of all trees.
            trees = above.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
            trees = _with_roots(_number(trees, ["name"], f"{folder}/trees"), f"{folder}/top", levels, top=True)
            above = trees.select(
                F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "witness", F.col("node").alias("subroot"), "root"
            )
    else:
        above = _with_roots(above, f"{folder}/above", levels, top)
    roots = [c for c in ("subroot", "root") if c in above.columns]
    above = above.select(F.col("tree").alias("_tree"), F.col("position").alias("_block"), F.col("witness").alias("_witness"), *roots)
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.expr(f"position div {3**levels}") == F.col("_block"))
    return grown.join(above, same).select(*nodes.columns, F.concat("witness", "_witness").alias("witness"), *roots)


def build_manifest(
    docs: DataFrame, keep: Mapping[str, Column] | None = None, fields: Sequence[str] = FIELDS, levels: int = LEVELS
) -> DataFrame:
    """Manifest of ``docs``: doc_id, source, leaf, subroot, root, witness, and what ``keep`` computes from their rows.

    ``fields`` make up a leaf. Within a source documents are ordered by doc_id,
    rows with the same one by their digests; nulls come first and are a source
    of their own. Equal rows stay separate leaves. An empty table has an empty
    manifest. Further columns are ignored.
    """
    folder = new_folder(docs.sparkSession, "manifest")
    kept = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *[c.alias(f"keep_{k}") for k, c in (keep or {}).items()])
    # Digests are taken before the rows are ranged, so texts are read once and never shuffled.
    leaves = docs.select(F.col("source").alias("tree"), leaf_of(fields).alias("node"), kept.alias("kept"))
    leaves.write.option("compression", "zstd").parquet(f"{folder}/leaves")
    leaves = docs.sparkSession.read.parquet(f"{folder}/leaves")
    placed = _number(leaves.withColumn("doc_id", F.col("kept.doc_id")), ["doc_id", "node"], f"{folder}/order").drop("doc_id")
    return _with_roots(placed, folder, levels).select(
        "kept.doc_id", F.col("tree").alias("source"), F.col("node").alias("leaf"), "subroot", "root", "witness",
        *[F.col(f"kept.keep_{k}").alias(k) for k in keep or {}],
    )
