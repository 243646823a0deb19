"""A dataset manifest: one hash tree over all documents, and a proof for each that it belongs to the tree's root.

Every document is a leaf.  The leaves of a source, by ``doc_id``, are hashed in runs of 16 consecutive ones, the hashes
in runs again, and so on until one is left, the source's own root.  These are joined into the root in the same way.

The levels are stored as node rows that name the node above them and hold their siblings.  A recursive query climbs from
the leaves to the root.  It appends the siblings that it meets, which make the proof, and folds each leaf's hash, as its
text is now, into the node above.  The leaves of a run meet the same siblings from there up, so they climb in one row.
All leaves of a source pass its upper nodes; those have a row for each block of runs, so no key gathers all climbers.

A null value counts as such, so a null text and an empty one have different leaves.  Documents without a source form the
first source, and one without an id comes first in its source.  Repeated rows are leaves beside each other.  A single
document is the root itself.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import global_row_number
from ledgerlens.llm.storage import stored

FANOUT = 16
#: Runs of leaves that share a row of each node above them.
BLOCK = FANOUT ** 3
#: The tree over the sources; the sources' own trees count from 0.
TOP = -1
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: ``tree, level, place`` is the node reached, ``run`` of ``source`` where the climb began.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT source, run, block, node, hashes, '' AS proof FROM {starts}
  UNION ALL
  SELECT c.source, c.run, c.block, n.above, transform(c.hashes, h -> sha2(concat(n.before, h, n.after), 256)),
         concat(c.proof, n.before, n.after)
  FROM climb c JOIN {nodes} n ON n.node = c.node AND n.block = c.block)
SELECT source, run, hashes AS folded, proof FROM climb WHERE node.tree = {top} AND node.level = {height}
"""


def leaf_hash(*values: str) -> Column:
    """The hash of a document's values, each as its length in bytes and itself, or a dash for null."""
    def field(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(F.col(v).cast("string")) for v in values]), 256)


def numbered_leaves(docs: DataFrame, now: str) -> DataFrame:
    """``tree, size, place, doc_id, leaf, current``: each source's leaves in order, with their number."""
    facts = "doc_id", "source", "lang", "n_chars"
    leaf = leaf_hash(*facts, "text")
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), (
        leaf if now == "text" else F.when(F.col(now).eqNullSafe(F.col("text")), leaf).otherwise(leaf_hash(*facts, now))
    ).alias("current"))
    ordered = global_row_number(
        leaves, [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("leaf")], "number", start=0)
    sources = ordered.groupBy(F.col("source").alias("name")).agg(
        F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = stored(global_row_number(sources, [F.asc("first")], "tree", start=0), "manifest-sources")
    return ordered.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", "size", (F.col("number") - F.col("first")).alias("place"), "doc_id", "leaf", "current")


def node(level: int, tree: str = "tree", size: str = "size", place: str | Column = "place") -> Column:
    """A node's name; the last one of a source's tree is a leaf of the tree over the sources."""
    own = F.col(tree), F.lit(level), F.col(place) if isinstance(place, str) else place
    last = F.lit(TOP).cast("long"), F.lit(0), F.col(tree)
    is_last = (F.col(size) == 1) & (F.col(tree) != TOP)
    return F.struct(*[F.when(is_last, a).otherwise(b).alias(name)
                      for name, a, b in zip(("tree", "level", "place"), last, own, strict=True)])


def in_runs(nodes: DataFrame, *columns: str) -> DataFrame:
    """The nodes ``tree, size, place`` of a level in runs, which are the nodes of the next one: ``parts`` has their columns."""
    def runs(count: Column) -> Column:
        return F.floor(count / FANOUT).cast("long")

    return nodes.groupBy("tree", runs(F.col("size") + (FANOUT - 1)).alias("size"), runs(F.col("place")).alias("place")).agg(
        F.array_sort(F.collect_list(F.struct("place", *columns))).alias("parts"))


def siblings(hashes: str, slot: Column) -> tuple[Column, Column]:
    """The hashes before and after a place of a run, each as one text."""
    return F.array_join(F.slice(hashes, F.lit(1), slot), ""), F.array_join(F.slice(hashes, slot + 2, F.lit(FANOUT)), "")


def levels_above(nodes: DataFrame, level: int, largest: int, blocks: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The linked rows of the nodes ``tree, size, place, hash`` and of all above them but the last; and each level's nodes.

    Level 0 holds the sources, level 1 the runs of leaves.
    """
    linked, levels, over_sources = [], [nodes], level == 0
    while largest > 1:
        runs = stored(in_runs(nodes.where("size > 1"), "hash").withColumn("hash", F.sha2(F.array_join("parts.hash", ""), 256)),
                      "manifest-level")
        before, after = siblings("hashes", F.col("slot"))
        if over_sources:  # passed from every block
            first, last = F.lit(0), F.lit(blocks - 1)
        else:
            width = FANOUT ** (level - 1)  # runs of leaves below each node
            first = F.floor(F.col("child") * width / BLOCK)
            last = F.least(F.floor(((F.col("child") + 1) * width - 1) / BLOCK), F.lit(blocks - 1))
        linked.append(runs.select("tree", "size", "place", F.col("parts.hash").alias("hashes"), F.posexplode("parts").alias("slot", "part"))
                      .withColumn("child", F.col("part.place")).select(
            F.struct("tree", F.lit(level).alias("level"), F.col("child").alias("place")).alias("node"),
            node(level + 1).alias("above"), before.alias("before"), after.alias("after"),
            F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("block")))
        nodes = runs.select("tree", "size", "place", "hash")
        levels.append(nodes)
        largest, level = -(-largest // FANOUT), level + 1
    return linked, levels


def climbed(starts: DataFrame, nodes: DataFrame, height: int) -> DataFrame:
    """Where each climb ends: the leaves' hashes folded up to the root, and the siblings passed on the way."""
    spark = starts.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # every leaf climbs
    try:
        return stored(spark.sql(CLIMB, starts=starts, nodes=nodes, top=TOP, height=height), "manifest-climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def prove(docs: DataFrame, now: str = "text") -> DataFrame:
    """Every document's leaf, proof and the root that its text in the column ``now`` leads to.

    Columns are ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.  The tree is that of the column ``text``.
    """
    alone = (F.col("size") == 1) & (F.size("parts") == 1)  # a source's only leaf is not hashed again
    runs = stored(in_runs(numbered_leaves(docs, now), "leaf", "current", "doc_id").withColumn(
        "hash", F.when(alone, F.col("parts.leaf")[0]).otherwise(F.sha2(F.array_join("parts.leaf", ""), 256))),
        "manifest-runs")
    largest, sources = runs.agg(F.max("size"), F.max("tree") + 1).first()
    blocks = -(-(largest or 0) // BLOCK)
    nodes, levels = levels_above(runs.select("tree", "size", "place", "hash"), 1, largest or 0, blocks)
    tops = levels[0].where("size = 1")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("size = 1"))
    tops = stored(tops.select("tree", F.col("hash").alias("subroot")), "manifest-tops")
    over, levels = levels_above(tops.select(F.lit(TOP).cast("long").alias("tree"), F.lit(sources).cast("long").alias("size"),
                                            F.col("tree").alias("place"), F.col("subroot").alias("hash")), 0, sources or 0, blocks)
    root = levels[-1].select("hash").first()

    def replaced(part: Column, slot: Column) -> Column:
        before, after = siblings("parts.leaf", slot)
        return F.sha2(F.concat(before, part["current"], after), 256)

    starts = runs.select(F.col("tree").alias("source"), F.col("place").alias("run"), F.floor(F.col("place") / BLOCK).alias("block"),
                         node(1).alias("node"),
                         F.when(alone, F.col("parts.current")).otherwise(F.transform("parts", replaced)).alias("hashes"))
    linked = starts.sparkSession.createDataFrame([], "node struct<tree: long, level: int, place: long>, above struct<tree: long, "
                                                 "level: int, place: long>, before string, after string, block long")
    for rows in nodes + over:
        linked = linked.unionByName(rows)
    ends = climbed(starts, linked, len(levels) - 1)
    before, after = siblings("leaves", F.col("slot"))
    return (runs.join(ends, (F.col("tree") == F.col("source")) & (F.col("place") == F.col("run"))).join(tops, "tree")
            .select("subroot", "folded", "proof", F.col("parts.leaf").alias("leaves"), F.posexplode("parts").alias("slot", "part"))
            .select("part.doc_id", "part.leaf", "subroot", F.lit(root and root["hash"]).alias("root"),
                    F.sha2(F.concat(before, after, "proof"), 256).alias("proof_sha256"), F.col("folded")[F.col("slot")].alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
