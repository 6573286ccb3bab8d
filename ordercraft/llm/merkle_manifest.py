"""A Merkle manifest of a dataset: one hash for all documents, and a proof for each.

Every document is a leaf.  The leaves of a source, by document id, form a tree: while it has
several nodes, each run of three neighbours (the last run may be shorter) becomes one node
with the hash of theirs.  The sources' roots form the top tree in the same way, in the order
of the sources' names, null first.  A document's path lists its siblings on every level, so
it can be checked against the root without any other document.

All levels of a block of :data:`BLOCK` neighbours are made on the rows of its leaves, as
windows over one shuffle.  The row of a run's first child holds the parent, so on every level
siblings are a fixed number of rows apart.  The blocks' top nodes are the leaves of the next
round."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.tables import lookup_join
from ordercraft.session import drop_staged, stage_table

RUN = 3
#: Levels of a block; it has RUN ** LEVELS leaves.
LEVELS = 7
BLOCK = RUN**LEVELS

#: Columns that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(docs: DataFrame, **changed: Column) -> Column:
    """SHA-256 of a document's fields, each as its length in bytes, a colon and its value,
    or ``-`` if null.  ``changed`` gives other values for some fields."""
    values = [changed.get(c, docs[c]).cast("string") for c in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``position``, counted from 0 in ``order`` in each tree, and ``leaves``, the tree's
    size.  A large tree is sorted and counted by many tasks."""
    rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id())
    rows = stage_table(rows, "merkle-leaves")
    task = F.shiftright("row", 33)
    stretches = rows.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = stage_table(stretches.select(
        F.col("tree").alias("_tree"), F.col("task").alias("_task"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves"),
    ), "merkle-stretches")
    found = lookup_join(rows, stretches, (rows["tree"] == stretches["_tree"]) & (task == stretches["_task"]), "inner")
    return found.withColumn("position", F.col("row") + F.col("shift")).drop("row", "shift", "_tree", "_task")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Adds ``path``, a node's siblings on the next :data:`LEVELS` levels, and ``top``, the
    node that its block comes to."""
    position, leaves = F.col("position"), F.col("leaves")
    block = Window.partitionBy("tree", "block").orderBy("position")
    rows = nodes.withColumns({"block": F.floor(position / BLOCK), "node_0": F.col("digest")})
    for level in range(LEVELS):
        # Only rows whose position is a multiple of ``step`` hold a node of this level.
        node, step = F.col(f"node_{level}"), RUN**level
        slot, several = F.floor(position / step) % RUN, leaves > step
        earlier = [F.when(slot >= k, F.lag(node, k * step).over(block)).otherwise("") for k in range(RUN - 1, 0, -1)]
        later = [F.when((slot + k < RUN) & (position + k * step < leaves), F.lead(node, k * step).over(block)).otherwise("") for k in range(1, RUN)]
        rows = rows.withColumns({"earlier": F.concat(*earlier), "later": F.concat(*later)})
        siblings = F.when(several, F.concat("earlier", F.lit("."), "later", F.lit("/"))).otherwise("")
        parent = F.when(several, F.sha2(F.concat(node, "later"), 256)).otherwise(node)
        rows = rows.withColumns({
            f"path_{level}": F.when(node.isNotNull(), siblings),
            f"node_{level + 1}": F.when(node.isNotNull() & (slot == 0), parent),
        })
    # The last value so far is that of the row which holds a node's ancestor.
    held = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = F.concat(*(F.last(f"path_{level}", ignorenulls=True).over(held) for level in range(LEVELS)))
    return rows.select(*nodes.columns, "block", path.alias("path"), F.last(f"node_{LEVELS}", ignorenulls=True).over(held).alias("top"))


def tree_paths(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``path`` and ``top``, the root of its tree, to leaves with the columns ``tree``
    and ``digest``; the leaves of a tree are in the given order."""
    rounds = [stage_table(_climbed(_placed(leaves, order)), "merkle-block")]
    while not (above := rounds[-1].where((F.col("leaves") > BLOCK) & (F.col("position") % BLOCK == 0))).isEmpty():
        nodes = above.select("tree", F.col("block").alias("position"), F.ceil(F.col("leaves") / BLOCK).alias("leaves"), F.col("top").alias("digest"))
        rounds.append(stage_table(_climbed(nodes), "merkle-block"))
    found = rounds.pop()
    while rounds:
        upper = stage_table(found.select(*(F.col(c).alias(f"_{c}") for c in ("tree", "position", "path", "top"))), "merkle-upper")
        lower = rounds.pop()
        found = lookup_join(lower, upper, (lower["tree"] == upper["_tree"]) & (lower["block"] == upper["_position"]))
        found = found.withColumns({"path": F.concat("path", F.coalesce("_path", F.lit(""))), "top": F.coalesce("_top", "top")})
    return found.select(*leaves.columns, "path", "top")


def merkle_manifest(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, leaf, subroot (of its source), root, path, and the
    columns named in ``keep``.

    ``path`` holds one ``earlier.later/`` for each level up to the root: the digests of the
    siblings before and after the document's ancestor.  Rows that repeat an id are leaves of
    their own, in the order of their digests; null ids come first.  An empty table gives an
    empty result; other columns of ``docs`` are not looked at."""
    # The first character keeps a null source apart from an empty name, and before it.
    source = F.coalesce(F.concat(F.lit("1"), docs["source"].cast("string")), F.lit("0"))
    leaves = docs.select(source.alias("tree"), docs["doc_id"], leaf_digest(docs).alias("digest"), *(docs[c].alias(f"keep_{c}") for c in keep))
    found = stage_table(tree_paths(leaves, ["doc_id", "digest"]), "merkle-sources")
    sources = found.groupBy("tree").agg(F.first("top").alias("digest"))
    sources = tree_paths(sources.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest"), ["source_tree"])
    sources = stage_table(sources.select("source_tree", F.col("path").alias("upper_path"), F.col("top").alias("root")), "merkle-top")
    return lookup_join(found, sources, found["tree"] == sources["source_tree"], "inner").select(
        "doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "upper_path").alias("path"),
        *(F.col(f"keep_{c}").alias(c) for c in keep),
    )


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root."""
    return F.sha2(F.translate(path, "./", ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a document's leaf and the siblings on its path lead to."""
    levels = F.filter(F.split(path, "/"), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda node, level: F.sha2(
        F.concat(F.substring_index(level, ".", 1), node, F.substring_index(level, ".", -1)), 256))
