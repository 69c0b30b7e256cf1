"""Near duplicates by MinHash with tensored banding, checked on the full shingle sets.

*Candidates.* Two collections of ``TABLES`` short keys, each made of
``KEY_HASHES`` MinHash values, are combined pairwise into ``TABLES ** 2`` table
keys. 60 MinHash values so serve 100 tables of six values each, which would take
600 if every table had its own. Two documents of similarity s share a table with
probability (1 - (1 - s^3)^10)^2: 0.998 at 0.8, and 0.99999 at 0.9.

*Checks.* Documents with equal sets form one node. Within a bucket every node is
compared with the first one, the bucket's hub, rather than with all others. Nodes
that then still belong to different components though they share a hub are
compared in blocks, so no link is lost because both ends differ from the hub.
Each comparison uses the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ordertide.llm.components import connected_components
from ordertide.llm.shingles import MinHasher, shingle_hashes
from ordertide.llm.storage import joinable, saved
from ordertide.sources.tables import read_table

TABLES = 10
KEY_HASHES = 3
# Nodes compared at a time on each side of a block.
BLOCK = 128
SIMILARITY_PERCENT = 80


def _node(shingles: np.ndarray) -> int | None:
    """A signed 64-bit name of a shingle set; none for the empty set."""
    return int(np.uint64(xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)) if len(shingles) else None


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(2 * TABLES * KEY_HASHES)
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), width)
                sizes.append(len(shingles))
                nodes.append(_node(shingles))
                values = hasher(shingles).reshape(2 * TABLES, KEY_HASHES)
                keys.append([xxh3_64_intdigest(value.tobytes()) for value in values])
            keys = np.array(keys, np.uint64).astype(np.int64).reshape(len(sizes), 2 * TABLES)
            lists = lambda part: pa.FixedSizeListArray.from_arrays(pa.array(part.ravel()), TABLES).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists(keys[:, :TABLES]), lists(keys[:, TABLES:])],
                ["doc_id", "n_shingles", "node", "left", "right"],
            )

    return sign


def _sets(width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(text.as_py(), width) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "shingles"]
            )

    return build


def _compare(percent: int):
    def linked(block: pd.DataFrame) -> pd.DataFrame:
        """Pairs of labels that some left and some right node of the block link."""
        sets = [np.frombuffer(x, np.uint64) for x in block["shingles"]]
        sizes = np.array([len(x) for x in sets])
        words, codes = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        labels, is_left = block["label"].to_numpy(), block["is_left"].to_numpy()
        right = np.flatnonzero(block["is_right"].to_numpy())
        if not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        right_codes = np.concatenate([codes[ends[i] - sizes[i] : ends[i]] for i in right])
        starts = np.cumsum(sizes[right]) - sizes[right]
        present, found = np.zeros(len(words), np.int64), set()
        for i in np.flatnonzero(is_left):
            own = codes[ends[i] - sizes[i] : ends[i]]
            present[own] = 1
            shared = np.add.reduceat(present[right_codes], starts)
            present[own] = 0
            close = (100 * shared >= percent * (sizes[i] + sizes[right] - shared)) & (labels[right] != labels[i])
            found.update((int(labels[i]), int(x)) for x in labels[right][close])
        return pd.DataFrame(list(found), columns=["a", "b"]).astype("int64")

    return linked


def _links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the nodes of each block: ``hub, row, column, node, label, is_left, is_right``."""
    return (
        rows.join(sets, "node")
        .groupBy("hub", "row", "column")
        .applyInPandas(_compare(percent), "a long, b long")
        .distinct()
    )


def _hub_blocks(stars: DataFrame) -> DataFrame:
    """Each hub against its members, ``BLOCK`` members at a time."""
    counted = stars.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = stars.join(counted, "hub").select(
        "hub", F.lit(0).alias("row"), F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("column"), "node",
        F.col("node").alias("label"), F.lit(False).alias("is_left"), F.lit(True).alias("is_right"),
    )
    hubs = counted.select(
        "hub", F.lit(0).alias("row"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("column"), F.col("hub").alias("node"),
        F.col("hub").alias("label"), F.lit(True).alias("is_left"), F.lit(False).alias("is_right"),
    )
    return members.union(hubs)


def _rest_blocks(stars: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes that share a hub but no component.

    The largest component around a hub is only compared with the others, not
    with itself, so a large group of copies with few strays costs its size
    times the number of blocks of strays.
    """
    around = stars.union(stars.select("hub", F.col("hub").alias("node")).distinct())
    named = around.join(roots, "node", "left").select("hub", "node", F.coalesce("root", "node").alias("label"))
    parts = named.groupBy("hub", "label").agg(F.count("*").alias("n"))
    hubs = (
        parts.groupBy("hub")
        .agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("total"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select(
            "hub", F.col("main.label").alias("main"),
            F.ceil((F.col("total") - F.col("main.n")) / BLOCK).cast("int").alias("others"),
            F.ceil(F.col("main.n") / BLOCK).cast("int").alias("mains"),
        )
    )
    rows = named.join(hubs, "hub").withColumn("in_main", F.col("label") == F.col("main"))
    spot = F.pmod(F.xxhash64("node"), F.when(F.col("in_main"), F.col("mains")).otherwise(F.col("others"))).cast("int")
    rows = rows.withColumn("spot", spot)
    stray_rows = F.sequence(F.lit(0), F.col("others") - 1)
    cells = F.when(
        F.col("in_main"), F.transform(stray_rows, lambda i: F.struct(i.alias("row"), (F.col("others") + F.col("spot")).alias("column")))
    ).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("others") + F.col("mains") - 1),
            lambda i: F.struct(F.least(i, F.col("spot")).alias("row"), F.greatest(i, F.col("spot")).alias("column")),
        )
    )
    placed = rows.select("hub", "node", "label", "spot", "in_main", F.explode(cells).alias("cell"))
    return placed.select(
        "hub", "cell.row", "cell.column", "node", "label",
        (~F.col("in_main") & (F.col("cell.row") == F.col("spot"))).alias("is_left"),
        (F.col("in_main") | (F.col("cell.column") == F.col("spot"))).alias("is_right"),
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest ID reachable over links, and that document is kept. A null or
    wordless text has no shingles, is linked with nothing and is kept. Rows that
    repeat an ID get a row each. A row without an ID joins the group of an equal
    set and is kept only if no member has an ID. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = saved(
        texts.mapInArrow(_signatures(width), "doc_id long, n_shingles long, node long, left array<long>, right array<long>"), "signatures"
    )
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("left").alias("left"), F.first("right").alias("right"))

    keyed = nodes.select("node", F.posexplode("left").alias("i", "l"), "right").select("node", "i", "l", F.posexplode("right").alias("j", "r"))
    keyed = keyed.select("node", F.xxhash64("i", "l", "j", "r").alias("key"))
    hubs = keyed.withColumn("hub", F.expr("min(node) over (partition by key)"))
    stars = saved(hubs.where("hub != node").select("hub", "node").distinct(), "stars")

    wanted = stars.select("node").union(stars.select("hub")).distinct()
    carriers = nodes.select("node", "first_id").join(wanted, "node", "left_semi").select(F.col("first_id").alias("doc_id")).distinct()
    sets = saved(texts.join(joinable(saved(carriers, "carriers")), "doc_id", "left_semi").mapInArrow(_sets(width), "node long, shingles binary").where("node is not null"), "sets")

    to_hubs = saved(_links(_hub_blocks(stars), sets, percent), "links")
    roots = connected_components(to_hubs)
    rest = saved(_links(_rest_blocks(stars, roots), sets, percent), "links")
    if not rest.isEmpty():
        roots = connected_components(to_hubs.union(rest))

    grouped = nodes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "root").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), width=2)
