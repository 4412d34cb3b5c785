"""A Merkle manifest of a text collection, and proofs that single documents belong to it.

Every document is a leaf.  The leaves of a source, in ascending ``doc_id`` order, are
joined in runs of 16 into parent digests until one is left, and the digests of the
sources are joined in the same way into the root.  Only every second level is
written down: a stored row holds the nodes of one aligned subtree of 256, and a proof
works out the level between from them, gives out the siblings and forgets the level.
So a manifest costs little more than one digest per document, and no task ever holds
more than one subtree.

Digests are lower-case hex SHA-256 texts; a parent is the digest of its children's
texts one after another.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopledger.llm.arrays import indexes, let

RUN = 16
SUBTREE = RUN * RUN
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_PATH = "CAST(array() AS array<struct<before: string, after: string>>)"


def document_digest(**replaced: Column | str) -> Column:
    """The digest of a document's fields, some of them taken from other columns.

    A field counts as its length in bytes, a colon and its value; a missing one as ``-``.
    """
    values = [F.col(replaced.get(f, f)) if isinstance(replaced.get(f, f), str) else replaced[f] for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")),
                                        F.lit("-")) for v in values]), 256)


@dataclass(frozen=True)
class Manifest:
    """Folders with the stored nodes, one per second level from the leaves up; one row per subtree of 256.

    ``documents`` holds a tree per source, ``sources`` the tree over them.
    """

    documents: list[str]
    sources: list[str]


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``position`` within their ``tree`` and the ``size`` of the tree.

    One distributed sort; the places of a tree that reaches over several tasks are
    shifted by what the tasks before hold, which is one small row per task and tree.
    """
    rows.sort("tree", *order).withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder).withColumn("task", F.shiftright("place", 33))
    held = placed.groupBy("task", "tree").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = held.select("task", "tree", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return (placed.join(shifts, ["task", "tree"])
            .withColumn("position", F.col("place") + F.col("shift")).drop("task", "place", "shift"))


def _parents(digests: Column) -> Column:
    """One digest per run of 16 ``digests``."""
    return F.transform(indexes(F.ceil(F.size(digests) / RUN).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(digests, i * RUN + 1, RUN), ""), 256))


def _write_levels(nodes: DataFrame, folder: str) -> tuple[list[str], DataFrame]:
    """Stores numbered ``nodes`` (tree, size, position, digest, more) and every second level above
    them.  Returns the folders and the top digest of each tree."""
    levels, tops = [], []
    while True:
        more = [c for c in nodes.columns if c not in ("tree", "size", "position")]
        levels.append(f"{folder}/level-{2 * len(levels):02d}")
        (nodes.groupBy("tree", "size", F.expr(f"position div {SUBTREE}").alias("block"))
         .agg(F.sort_array(F.collect_list(F.struct("position", *more))).alias("nodes"))  # at most 256
         .write.parquet(levels[-1]))
        stored = nodes.sparkSession.read.parquet(levels[-1])
        tops.append(stored.where("size = 1").select("tree", F.col("nodes")[0]["digest"].alias("digest")))
        low = F.col("size") <= RUN
        parents = _parents(F.col("nodes.digest"))
        nodes = stored.where("size > 1").select(
            "tree", F.ceil(F.col("size") / F.when(low, RUN).otherwise(SUBTREE)).alias("size"),
            F.col("block").alias("position"),
            F.get(F.when(low, parents).otherwise(let(parents, _parents)), 0).alias("digest"))
        if nodes.isEmpty():
            return levels, reduce(DataFrame.unionByName, tops)


def write_manifest(docs: DataFrame, folder: str, received: Column | None = None) -> Manifest:
    """Writes the manifest of ``docs`` (doc_id, source, lang, n_chars, text) below the new ``folder``.

    ``received``: a digest to check later in place of the document's own, such as that of
    a copy.  Documents without doc_id come first in their source, rows that share one are
    ordered by their digests, and documents without source form a source of their own, the
    first.  Other columns do not matter.  An empty table gives a manifest without proofs.
    """
    own = document_digest()
    docs.select(F.struct(F.col("source").isNotNull().alias("known"), "source").alias("tree"), "doc_id",
                own.alias("digest"), (own if received is None else received).alias("received")
                ).write.parquet(f"{folder}/digests")
    leaves = _numbered(docs.sparkSession.read.parquet(f"{folder}/digests"), ["doc_id", "digest", "received"],
                       f"{folder}/places")
    documents, tops = _write_levels(leaves, folder)
    subroots = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest")
    sources, _ = _write_levels(_numbered(subroots, ["source"], f"{folder}/sources/places"), f"{folder}/sources")
    return Manifest(documents, sources)


def _siblings(digests: Column, i: Column) -> Column:
    """The digests before and after number ``i`` in its run."""
    at = i % RUN
    return F.struct(F.array_join(F.slice(digests, i - at + 1, at), "").alias("before"),
                    F.array_join(F.slice(digests, i + 2, RUN - 1 - at), "").alias("after"))


def _descend(spark: SparkSession, levels: list[str], tops: DataFrame) -> DataFrame:
    """The leaves with their siblings on all levels, put before those of ``tops`` (tree, path, more)."""
    more = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for level in reversed(levels):
        stored = spark.read.parquet(level)
        ending = stored.where("size = 1").select("tree", "block").join(tops, "tree")
        above = ending if above is None else above.unionByName(ending)
        path = lambda digests, parents: F.transform("nodes", lambda node, i: F.struct(node.alias("node"), F.concat(
            F.when(F.col("size") > 1, F.array(_siblings(digests, i))).otherwise(F.expr(NO_PATH)),
            F.when(F.col("size") > RUN, F.array(_siblings(parents, F.shiftright(i, 4)))).otherwise(F.expr(NO_PATH)),
            F.col("path")).alias("path")))
        found = let(F.col("nodes.digest"), lambda digests: let(_parents(digests), lambda parents: path(digests, parents)))
        rows = (stored.join(above, ["tree", "block"]).select("tree", *more, F.explode(found).alias("found"))
                .select("tree", *more, "found.node.*", "found.path"))
        above = rows.select("tree", F.col("position").alias("block"), "path", *more)
    return rows


def extract_proofs(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Every document with what proves that it belongs to the collection.

    One row per document: doc_id, its ``digest``, the ``received`` one, the ``subroot`` of
    its source, the ``root``, and ``path``: per level, from the document up, the digests
    ``before`` and ``after`` its ancestor there.
    """
    top = spark.read.parquet(manifest.sources[-1]).where("size = 1").select(
        "tree", F.col("nodes")[0]["digest"].alias("root"), F.expr(NO_PATH).alias("path"))
    sources = _descend(spark, manifest.sources, top).select(
        F.col("source").alias("tree"), "path", "root", F.col("digest").alias("subroot"))
    return _descend(spark, manifest.documents, sources).select(
        "doc_id", "digest", "received", "subroot", "root", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to by ``path``."""
    return F.aggregate(path, digest, lambda d, level: F.sha2(F.concat(level["before"], d, level["after"]), 256))
