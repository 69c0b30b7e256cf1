"""Draws the documents that resemble a target corpus, by importance resampling.

*Weights.* Single words and pairs of neighbours are hashed into ``BUCKETS`` buckets. A bucket's gain is
the logarithm of how much more frequent it is in the target than in the corpus, and a document's
weight is the mean gain of its features. The gains are one small array, so a batch of texts is
weighed by looking up and adding up numbers.

*Draw.* Each weight gets Gumbel noise, drawn from a hash of the document's ID. The documents with the
highest sums are then a random sample without replacement, in proportion to the weights.

*Order.* The sums are put in order by a radix sort that starts with the least significant digit. Rows
carry their present place. A pass counts the rows of each digit in every block of places; prefix sums
over the digits, and over the blocks of one digit, tell where the rows of a block go, and rows with
the same digit keep their order. No task ever holds more than one block, whatever the scores are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.batches import slices
from ordertide.llm.storage import saved
from ordertide.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
SEED = 7
# Rows that one task puts in order, and the bits of one digit.
BLOCK = 1 << 16
DIGIT_BITS = 16
# Words of more bytes are hashed together with the word before, instead of by table.
_TABLED = 64
# Letters and digits of ASCII and all other characters make up words; upper case counts as lower case.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@lru_cache(maxsize=1)
def _appended() -> np.ndarray:
    """What the checksum of a text becomes when ``n`` bytes follow it: by ``n``, and by each byte of the checksum."""
    after = lambda n, value: crc32(bytes(n), value) ^ crc32(bytes(n))
    return np.array([[[after(n, byte << shift) for byte in range(256)] for shift in (0, 8, 16, 24)] for n in range(_TABLED + 1)], np.uint32)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature and the text it is from, and how many words each text has."""
    texts = pc.fill_null(texts, "")
    ends, data = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1], texts.buffers()[2]
    plain = (data.to_pybytes() if data else b"").translate(_LETTERS)
    lists = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(plain)]))
    words = lists.flatten().dictionary_encode()
    known = [word.encode() for word in words.dictionary.to_pylist()]
    sums = np.fromiter(map(crc32, known), np.uint32, len(known))
    spaced = np.fromiter((crc32(b" ", x) for x in sums.tolist()), np.uint32, len(known))
    sizes = np.fromiter(map(len, known), np.int64, len(known))
    word, text = words.indices.to_numpy(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    word, text = word[sizes[word] > 0], text[sizes[word] > 0]
    paired = text[1:] == text[:-1]
    first, second = word[:-1][paired], word[1:][paired]
    table, size, before = _appended(), np.minimum(sizes[second], _TABLED), spaced[first]
    pairs = sums[second]
    for i in range(4):
        pairs = pairs ^ table[size, i, before >> np.uint32(8 * i) & np.uint32(255)]
    for i in np.flatnonzero(sizes[second] > _TABLED).tolist():
        pairs[i] = crc32(known[second[i]], int(before[i]))
    buckets = np.concatenate([sums[word], pairs]) % np.uint32(BUCKETS)
    return buckets, np.concatenate([text, text[1:][paired]]), np.bincount(text, minlength=len(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        total += np.bincount(_features(batch.column("text"))[0], minlength=BUCKETS)
    met = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> list[int]:
    """How many features of all ``texts`` fall in each bucket."""
    counts = [0] * BUCKETS
    for row in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    of_corpus, of_target = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return [int(np.floor(1000 * log((t + 1) * of_corpus / ((s + 1) * of_target)))) for s, t in zip(corpus, target, strict=True)]


def _weigh(gains: list[int]):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains, np.int64)
        for batch in slices(batches):
            buckets, text, n_words = _features(batch.column("text"))
            # Sums of integers below 2 ** 53 are exact as doubles.
            total = np.bincount(text, gain[buckets], batch.num_rows).astype(np.int64)
            n_features = np.maximum(2 * n_words - 1, 0)
            columns = [n_words, n_features, total // np.maximum(n_features, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def _noise(seed: int) -> Column:
    """A thousand times a Gumbel number drawn from the document's ID, rounded down."""
    drawn = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` with their ``place`` in the order of ``digit``; rows with the same digit keep their order."""
    placed = rows.withColumn("digit", digit)
    counts = saved(placed.groupBy("digit", "block").agg(F.count("*").alias("n")), "digit-counts")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each value of a digit.
    smaller = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(F.sum("n").over(earlier.orderBy("digit")), F.lit(0)).alias("smaller"))
    before = F.coalesce(F.sum("n").over(earlier.partitionBy("digit").orderBy("block")), F.lit(0))
    starts = counts.select("digit", "block", before.alias("before")).join(smaller, "digit").select("digit", "block", (F.col("before") + F.col("smaller")).alias("start"))
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    moved = placed.withColumn("within", within).join(starts, ["digit", "block"]).withColumn("place", F.col("start") + F.col("within"))
    return saved(moved.withColumn("block", F.floor(F.col("place") / BLOCK)).select(rows.columns), "sorted")


def radix_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0, in ascending order of ``keys``, which are non-null 64-bit integers; the first key counts most.

    Rows that agree in all keys follow each other in any order.
    """
    # At first a row stands where its partition file has it; a partition of more than a block's rows is several blocks.
    place = F.monotonically_increasing_id()
    rows = saved(rows.withColumn("place", place).withColumn("block", F.floor(F.col("place") / BLOCK)), "unsorted")
    limits = rows.agg(*(limit(key).alias(f"{name}_{key}") for key in keys for name, limit in (("least", F.min), ("most", F.max)))).first()
    passes = 0
    for key in reversed(keys):
        least, most = (limits[f"{name}_{key}"] or 0 for name in ("least", "most"))
        # Where a difference would not fit in 64 bits, the turned sign bit puts negative numbers first.
        wide = most - least >= 2**63
        above = F.col(key).bitwiseXOR(F.lit(-(2**63)).cast("long")) if wide else F.col(key) - least
        bits = 64 if wide else (most - least).bit_length()
        for shift in range(0, bits, DIGIT_BITS):
            rows, passes = _counting_pass(rows, F.shiftrightunsigned(above, shift).bitwiseAND(F.lit(2**DIGIT_BITS - 1).cast("long"))), passes + 1
    return (rows if passes else _counting_pass(rows, F.lit(0))).drop("block")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = LEAST_WORDS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_features, weight, score, rank``; the rank is null for documents that are not drawn.

    ``target`` has the column ``text``. Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down: those with the highest scores, and of equal ones those with smaller IDs. A null or
    wordless text has no features and weight 0. Rows that repeat an ID take part one by one, with the same noise. A row without
    an ID has no score and is never drawn. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts), bucket_counts(target))
    weighed = texts.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = saved(weighed.withColumn("score", F.col("weight") + _noise(seed)), "scored")
    taking_part = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    lot = scored.where(taking_part).select("doc_id", "n_features", "weight", "score", (-F.col("score")).alias("below"))
    ranked = radix_ranks(lot, ["below", "doc_id"])
    drawn = ranked.count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    others = scored.where(~taking_part).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank.alias("rank")).union(others)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark", ["text"]))
