"""Packs tokenised documents into sequences of fixed capacity.

Only the number of pieces of each length decides how to pack, and there are at
most ``capacity`` lengths. So the driver plans with this small histogram, whatever
the size of the corpus:

1. *Reduction.* A set of pieces that dominates all others which hold the same
   largest piece can be fixed for good: a partner that fills the sequence to the
   last token, the largest partner where no two fit, or no partner where none
   fits. All pieces of these lengths are paired at once, and the instance shrinks.
2. *Best fit.* The remaining pieces, longest first, go where they leave least room.

The plan says which ranks within a length go to which sequences. Spark numbers the
pieces of each length in blocks, so that a length shared by a third of the corpus
is spread over many tasks, and joins the plan.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.batches import bound_batches, slices
from ordertide.llm.storage import saved
from ordertide.llm.vocabulary import SPACE, byte_letters, id_lists
from ordertide.sources.tables import read_table

CAPACITY = 2048
SEPARATOR = 0
# Parts in which the pieces of one length are numbered.
BLOCKS = 1024
# How the byte-level vocabulary splits text before merging.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"


class ByteLevelTokenizer:
    """Token IDs of a byte-level vocabulary file, as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in parts["model"]["vocab"].items()}
        self._special = {token["content"]: array("I", [token["id"]]).tobytes() for token in parts["added_tokens"]}
        for token in self._special:
            ranks.pop(token.encode(), None)
        self._encode = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")").split

    def __call__(self, text: str) -> bytes:
        parts = self._split_special(text)
        return b"".join(self._special.get(part) or array("I", self._encode(part)).tobytes() for part in parts)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> ByteLevelTokenizer:
    """One for all tasks of a Python worker."""
    return ByteLevelTokenizer(definition)


def _cut(definition: str, capacity: int, checksums: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, end = _tokenizer(definition), array("I", [SEPARATOR]).tobytes()
        for batch in slices(batches):
            rows, all_ids = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = tokenize(text.as_py() or "") + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + ((total - start) % capacity or capacity)
                    rows.append((doc_id, piece, start, stop - start))
                    all_ids.append(ids[4 * start : 4 * stop])
                    start, piece = stop, piece + 1
            columns = [list(column) for column in zip(*rows, strict=True)] or [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            carried = pa.array(map(crc32, all_ids), pa.int64()) if checksums else id_lists(all_ids)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)), carried],
                ["doc_id", "piece", "start", "length", "ids_crc32" if checksums else "ids"],
            )

    return cut


def reduce_by_dominance(counts: list[int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fix sequences that some best packing holds; ``counts[l]`` pieces of length ``l`` shrink in place.

    Returns ``({length: pieces per sequence}, sequences)``.
    """
    fixed, changed = [], True
    while changed:
        changed = False
        for length in range(capacity, 0, -1):
            while counts[length]:
                room = capacity - length
                counts[length] -= 1  # the piece itself is no partner
                partner = next((other for other in range(room, 0, -1) if counts[other]), 0)
                small = next((other for other in range(1, partner + 1) if counts[other]), 0)
                second = small if small and counts[small] > 1 else next((o for o in range(small + 1, partner + 1) if counts[o]), capacity)
                counts[length] += 1
                if not partner:
                    held, times = {length: 1}, counts[length] if 2 * length > capacity else 1
                elif partner == room or small + second > room:
                    held = {length: 1, partner: 1} if partner != length else {length: 2}
                    times = min(counts[piece] // many for piece, many in held.items())
                    if partner != room:
                        times = 1  # what dominates may change with every piece taken
                else:
                    break
                for piece, many in held.items():
                    counts[piece] -= many * times
                fixed.append((held, times))
                changed = True
    return fixed


def best_fit(counts: list[int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Pack all pieces, longest first, each where it leaves least room; empties ``counts``."""
    by_room: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        room = length
        while counts[length]:
            while room < capacity and not by_room[room]:
                room += 1
            held, sequences = by_room[room].pop() if by_room[room] else ({}, counts[length])
            each = room // length
            full = min(sequences, counts[length] // each)
            rest = counts[length] - full * each if full < sequences else 0
            counts[length] -= full * each + rest
            if full:
                by_room[room - each * length].append((held | {length: each}, full))
            if rest:
                by_room[room - rest * length].append((held | {length: rest}, 1))
            if held and sequences > full + bool(rest):
                by_room[room].append((held, sequences - full - bool(rest)))
    return [group for groups in by_room for group in groups]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """``length, first_rank, last_rank, each, first_sequence, place``: where the pieces of a length go.

    Pieces of ranks ``first_rank`` to ``last_rank`` fill sequences from
    ``first_sequence`` on, ``each`` to a sequence, from position ``place``.
    """
    counts = [histogram.get(length, 0) for length in range(capacity + 1)]
    groups = reduce_by_dominance(counts, capacity) + best_fit(counts, capacity)
    merged: dict[tuple, int] = {}
    for held, sequences in groups:
        key = tuple(sorted(held.items(), reverse=True))
        merged[key] = merged.get(key, 0) + sequences
    plan, ranked, sequence = [], [0] * (capacity + 1), 0
    for held, sequences in merged.items():
        place = 0
        for length, each in held:
            plan.append((length, ranked[length], ranked[length] + each * sequences - 1, each, sequence, place))
            ranked[length] += each * sequences
            place += each * length
        sequence += sequences
    return plan


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", checksums: bool = False
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``ids`` are the piece's token IDs, which stand in the sequence from ``offset`` on. With ``checksums``
    a plan is made without moving them, and ``ids_crc32``, over the IDs as little-endian 32-bit integers, takes their place. A document's tokens end with one separator. Documents of more than
    ``capacity`` tokens are cut into full pieces, of which only the first may be
    shorter. Null and empty texts are a separator alone. Rows that repeat an ID
    are packed one by one; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    carried, kind = ("ids_crc32", "long") if checksums else ("ids", "array<int>")
    pieces = saved(texts.mapInArrow(_cut(vocabulary, capacity, checksums), f"doc_id long, piece int, start long, length long, {carried} {kind}"), "pieces")
    # At most ``capacity`` rows, so both the histogram and the plan stay small for any corpus.
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_sequences(histogram, capacity), "length long, first_rank long, last_rank long, each long, first_sequence long, place long"
    )

    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BLOCKS)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocked.groupBy("length", "block").count().select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    # Saved, it is not dealt by length any more, so the pieces are dealt by length and block.
    earlier = saved(earlier, "earlier-pieces")
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "start", carried)
    ranked = blocked.withColumn("within", F.row_number().over(within) - 1).join(earlier, ["length", "block"])
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("within"))
    turn = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            "doc_id", "piece", "start", "length", carried,
            (F.col("first_sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
            (F.col("place") + turn % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens of the byte-level 50k vocabulary, with a checksum of each piece's IDs."""
    return pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), byte_level_vocabulary(tokenizer_dir), checksums=True)


def byte_level_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The content of the byte-level 50k vocabulary file, by default from ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
