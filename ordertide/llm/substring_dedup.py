"""Removes passages that an earlier document of the corpus has already.

A window is ``width`` consecutive words. Every window that also stands in a document with a smaller ID goes.

*Copies.* Of documents with the same words, only the one with the smallest ID takes part; the others repeat it whole.

*Confirmed passages.* A window's landmark is the phrase in it with the lowest hash, a third of a window long.
Equal windows have equal landmarks, and neighbouring windows mostly share theirs, so the few landmarks
of each document tell where it may repeat another one. Only windows there are compared with those of the
whole corpus, by a 128-bit name: the hashes of the phrases that make up their two halves.

*Automata.* Documents are dealt into shards of bounded size. For each shard, the confirmed windows
that concern it are compiled into an Aho-Corasick automaton, and its documents stream through it as
sequences of phrases, half a window apart. This locates every occurrence, whatever stands around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ordertide.llm.batches import slices
from ordertide.llm.storage import joinable_by_size, saved
from ordertide.sources.tables import read_table

WIDTH = 50
# Windows of the documents in one shard, on average; an automaton takes about a kilobyte for each.
SHARD_WINDOWS = 50_000
SPANS = "array<struct<start: int, stop: int>>"
# Documents without an ID come after all others.
LAST = 2**63 - 1
# An odd factor can be undone, so a phrase's hash does not depend on where it stands.
_FACTOR = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Words:
    """The words of several texts as hashes in one row, and the hashes of phrases."""

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = lists.flatten().dictionary_encode()
        known = np.fromiter((xxh3_64_intdigest(word) for word in words.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(words.dictionary))
        real = np.array(pc.not_equal(words.dictionary, ""), bool)[words.indices.to_numpy()] if len(words) else np.zeros(0, bool)
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())[real]
        self.hashes = known[words.indices.to_numpy()[real]] if len(words) else np.zeros(0, np.uint64)
        self.counts = np.bincount(text, minlength=len(texts))
        self.stops = np.cumsum(self.counts)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * _powers(_FACTOR, len(text))[:-1], dtype=np.uint64)])
        self._undo = _powers(pow(_FACTOR, -1, 2**64), len(text))
        self._text = text

    def phrases(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each place on."""
        return _mixed((self._sums[length:] - self._sums[:-length]) * self._undo[: max(0, len(self._sums) - length)] + np.uint64(length))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each window starts, the text that it is in, and its landmark."""
        length = max(1, width // 3)
        lowest, reach, wanted = self.phrases(length), 1, width - length + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
        starts = np.arange(max(0, len(self.hashes) - width + 1))
        starts = starts[self._text[starts] == self._text[starts + width - 1]]
        return starts, self._text[starts], lowest[starts]


def _survey(width: int):
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _Words(batch.column("text"))
            _, text, landmarks = words.windows(width)
            order = np.lexsort((landmarks, text))
            text, landmarks = text[order], landmarks[order]
            new = np.append(True, (text[1:] != text[:-1]) | (landmarks[1:] != landmarks[:-1]))[: len(text)]
            digests = [xxh3_128_digest(words.hashes[stop - count : stop].tobytes()) for stop, count in zip(words.stops, words.counts, strict=True)]
            ends = pa.array(np.searchsorted(text[new], np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "version")), pa.array(words.counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(ends, pa.array(landmarks[new].view(np.int64)))],
                ["doc_id", "version", "n_words", "digest", "landmarks"],
            )

    return survey


def _suspicious_windows(width: int):
    """The windows of each text whose landmark is listed in its column ``landmarks``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _Words(batch.column("text"))
            starts, text, landmarks = words.windows(width)
            listed = [np.isin(landmarks[text == i], np.array(own, np.int64).view(np.uint64)) for i, own in enumerate(batch.column("landmarks").to_pylist())]
            starts, text = (x[np.concatenate(listed)] for x in (starts, text))
            phrases = words.phrases(width - width // 2).view(np.int64)
            ends = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
            within = starts - (words.stops - words.counts)[text]
            columns = [pa.array(within, pa.int32()), pa.array(phrases[starts]), pa.array(phrases[starts + width // 2])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "version")), *(pa.ListArray.from_arrays(ends, column) for column in columns)],
                ["doc_id", "version", "starts", "firsts", "seconds"],
            )

    return find


def _letters(*phrases: np.ndarray) -> str:
    """Each phrase as eight letters. An automaton searches the letters that can follow one by one, so the alphabet must be small."""
    return np.stack(phrases, axis=1).tobytes().decode("latin-1")


def _locate(width: int):
    def locate(docs: pa.Table, passages: pa.Table) -> pa.Table:
        """The stretches of each document that an automaton of the shard's passages finds in earlier documents."""
        half, found = width // 2, []
        automaton = ahocorasick.Automaton()
        letters = _letters(*(passages[name].to_numpy() for name in ("first", "second")))
        for i, earliest in enumerate(passages["earliest"].to_pylist()):
            automaton.add_word(letters[16 * i : 16 * i + 16], earliest)
        automaton.make_automaton()
        for row in range(docs.num_rows if len(automaton) else 0):
            doc_id = docs["doc_id"][row].as_py()
            own = LAST if doc_id is None else doc_id
            starts, firsts, seconds = (docs[name][row].values.to_numpy() for name in ("starts", "firsts", "seconds"))
            places, index = np.unique(np.concatenate([starts, starts + half]), return_index=True)
            order = np.lexsort((places, places % half))  # phrases that follow each other half a window apart
            places, phrases = places[order], np.concatenate([firsts, seconds])[index[order]]
            ends = [end // 8 for end, earliest in automaton.iter(_letters(phrases)) if end % 8 == 7 and earliest < own]
            ends = np.array(ends, np.int64)
            repeated = np.sort(places[ends - 1][places[ends] - places[ends - 1] == half])
            if len(repeated):
                apart = np.flatnonzero(np.diff(repeated) > width)
                spans = zip(repeated[np.append(0, apart + 1)].tolist(), (repeated[np.append(apart, len(repeated) - 1)] + width).tolist(), strict=True)
                found.append((doc_id, docs["version"][row].as_py(), [{"start": start, "stop": stop} for start, stop in spans]))
        columns = zip(*found, strict=True) if found else [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))]
        return pa.table([pa.array(list(column), kind) for column, kind in zip(columns, kinds, strict=True)], ["doc_id", "version", "spans"])

    return locate


def _order(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column), F.lit(LAST).cast("long"))


def _joined(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``texts`` with what was found for the row of the same ID and version."""
    list_bytes = 8 * F.size([name for name in found.columns if name not in ("doc_id", "version")][0])
    found = joinable_by_size(found, 32 + list_bytes).withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    return texts.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), how).drop("_id", "_version")


def repeated_passages(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, version, spans``: the words, from 0, of each document that repeat an earlier one.

    ``texts`` holds ``doc_id, version, text``; the first two name a row. Documents that repeat nothing are left out.
    """
    named = ["doc_id", "version"]
    survey = saved(texts.mapInArrow(_survey(width), "doc_id long, version long, n_words long, digest binary, landmarks array<long>"), "survey")
    long = survey.where(F.col("n_words") >= width)
    first = long.groupBy("digest").agg(F.min(_order()).alias("first"))
    # Joined on the ID as well, a text that makes up much of the corpus is no hot key.
    leads = first.select(F.col("digest").alias("_digest"), F.col("first").alias("_first"), F.lit(True).alias("leads"))
    judged = saved(long.join(leads, (F.col("digest") == F.col("_digest")) & (_order() == F.col("_first")), "left").drop("digest", "_digest", "_first"), "judged")
    leaders = judged.where("leads").select("doc_id", "version", "landmarks").dropDuplicates(named)
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("stop")))
    copies = judged.where("leads is null").select(*named, whole.alias("spans")).dropDuplicates(named)

    marks = leaders.select(*named, F.explode("landmarks").alias("landmark"))
    shared = marks.groupBy("landmark").agg(F.min(_order()).alias("least"), F.max(_order()).alias("most")).where("least < most").select("landmark")
    suspects = saved(marks.join(saved(shared, "shared-landmarks"), "landmark").groupBy(*named).agg(F.collect_set("landmark").alias("landmarks")), "suspects")
    suspected = _joined(texts, suspects, "inner").select(*named, "text", "landmarks")
    windows = saved(
        suspected.mapInArrow(_suspicious_windows(width), "doc_id long, version long, starts array<int>, firsts array<long>, seconds array<long>"), "windows"
    )

    shards = 1 + (windows.agg(F.sum(F.size("starts"))).first()[0] or 0) // SHARD_WINDOWS
    dealt = windows.withColumn("shard", F.pmod(F.xxhash64(*named), F.lit(shards)))
    phrases = dealt.select("doc_id", "shard", F.explode(F.arrays_zip("firsts", "seconds")).alias("both"))
    confirmed = (
        phrases.groupBy(F.col("both.firsts").alias("first"), F.col("both.seconds").alias("second"))
        .agg(F.min(_order()).alias("earliest"), F.max(_order()).alias("latest"), F.collect_set("shard").alias("shards"))
        .where("earliest < latest")
    )
    passages = confirmed.select("first", "second", "earliest", F.explode("shards").alias("shard"))
    located = dealt.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(_locate(width), f"doc_id long, version long, spans {SPANS}")
    return saved(located.dropDuplicates(named).union(copies), "repeated-passages")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            for span in reversed(spans or []):
                del words[span["start"] : span["stop"]]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def without_repeated_passages(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, text``, without the words of passages that an earlier document has.

    Words end at ASCII white space and are compared as they are; those that stay are joined by one space. A word goes
    if any window of ``width`` words (at least 2) around it also stands in a document with a smaller ID, as the documents came in. Null texts
    have no words and become empty. Rows that repeat an ID do not count as earlier than each other; rows without an
    ID come after all others. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    return _joined(texts, repeated_passages(texts, width), "left").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 50 words that an earlier one has, as a digest."""
    cut = without_repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
