"""Aligns the tokens of two tokenizers on the same texts.

The first tokenizer has a byte-level vocabulary, the second one is a sentencepiece model with byte
fallback. Where a token of both ends at the same byte, the text is cut; between two cuts lies a
group of tokens that cover the same bytes. The last tokens of a group are linked, and how often two
IDs are linked in the whole corpus tells which tokens correspond.

*Cuts.* Both libraries report which characters a token spans. Where all tokens of a word start
and end between characters, equal ends are cuts. In words with a token that ends inside a character
(half a character of the byte-level vocabulary, or a fallback byte), the cuts are found by the
lengths of the tokens' decoded bytes.

*Words.* No token of either vocabulary reaches over the space before a word, so every word is
aligned on its own, and each Python worker remembers the words it has met.

*Links.* Of two tokens that end together, the bytes of one end with those of the other. A token has
no more such partners than bytes, so the table of linked IDs is bounded by the two vocabularies,
some 500,000 rows, and is sent to every task whatever the size of the corpus.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordertide.llm.batches import WordMemory, bound_batches, slices, without_collector
from ordertide.llm.storage import saved
from ordertide.llm.vocabulary import byte_letters
from ordertide.sources.tables import read_table

# A space between two characters that are no white space.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class TokenAligner:
    """Token IDs of both tokenizers for whole texts, with a mark on those that end a group.

    A marked ID is ``2 * id + 1``, any other ``2 * id``.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self._first = Tokenizer.from_str(byte_level)
        self._first.encode_special_tokens = True  # their strings in a text are ordinary text
        self._second = SentencePieceProcessor(model_proto=pieces)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        self._first_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            self._first_bytes[i] = bytes(byte_of[letter] for letter in token if letter in byte_of)
        names = [(i, self._second.id_to_piece(i)) for i in range(self._second.get_piece_size())]
        self._second_bytes = [bytes([int(name[3:5], 16)]) if self._second.is_byte(i) else name.replace("▁", " ").encode() for i, name in names]
        self._first_sizes, self._second_sizes = (np.array(list(map(len, x)), np.int64) for x in (self._first_bytes, self._second_bytes))
        # Words can be encoded one by one unless a piece goes on after a space.
        self._by_word = not any("▁" in name.lstrip("▁") for _, name in names)
        self._words = WordMemory(self._align)

    def _align(self, words: list[str]) -> list[tuple[bytes, ...]]:
        """Marked IDs of both tokenizers for each word, as bytes; an empty tuple where the decoded bytes differ from the text."""
        spaced = [" " + word for word in words]
        first = self._first.encode_batch(spaced, add_special_tokens=False)
        second = self._second.encode(words, return_type="offset_mapping", num_threads=1)
        sides = []
        for ids, spans, sizes, shift in (
            ([x.ids for x in first], [x.offsets for x in first], self._first_sizes, 0),
            ([x["ids"] for x in second], [x["offsets"] for x in second], self._second_sizes, 1),
        ):
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
            starts, ends = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64, 2 * len(flat)).reshape(-1, 2).T + shift
            word = np.repeat(np.arange(len(words)), counts)
            last = np.append(word[1:] != word[:-1], True)[: len(word)]
            inside = (starts == ends) | (~last & (np.append(starts[1:], 0)[: len(starts)] < ends))
            reached = np.cumsum(sizes[flat])
            before = np.concatenate([[0], reached])[np.cumsum(counts) - counts]
            sides.append((flat, counts, word, ends, reached - before[word], inside))
        refined = np.zeros(len(words), bool)
        for _, _, word, _, _, inside in sides:
            refined[word[inside]] = True
        stride = 2 + 4 * max(map(len, spaced))
        ends = [word * stride + np.where(refined[word], in_bytes, in_characters) for _, _, word, in_characters, in_bytes, _ in sides]
        marked = []
        for (flat, counts, *_), own, other in zip(sides, ends, reversed(ends), strict=True):
            data, stops = (2 * flat + np.isin(own, other)).astype("<i4").tobytes(), 4 * np.cumsum(counts)
            marked.append([data[stop - 4 * count : stop] for stop, count in zip(stops.tolist(), counts.tolist(), strict=True)])
        pairs, names = list(zip(*marked, strict=True)), (self._first_bytes, self._second_bytes)
        if all(b"".join(map(name.__getitem__, side[0].tolist())) == "".join(spaced).encode() for side, name in zip(sides, names, strict=True)):
            return pairs
        if len(words) == 1:
            return [()]
        middle = len(words) // 2  # one of the words is not rendered as it is
        return self._align(words[:middle]) + self._align(words[middle:])

    def __call__(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Marked IDs of both tokenizers for each text."""
        split = [self._split(text) if text else [] for text in texts]
        known = self._words(chain.from_iterable(split))
        aligned = []
        for words in split:
            found = list(map(known.__getitem__, words))
            aligned.append(tuple(map(b"".join, zip(*found, strict=True))) if found and all(found) else (b"", b""))
        return aligned

    def _split(self, text: str) -> list[str]:
        if not self._by_word:
            return [text]
        words = text.split()
        # Single spaces alone can be cut at without looking at what surrounds them.
        return text.split(" ") if sum(map(len, words)) + len(words) - 1 == len(text) else BETWEEN_WORDS.split(text)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> TokenAligner:
    """One for all tasks of a Python worker, so that it keeps the words it knows."""
    return TokenAligner(byte_level, pieces)


def _forget_words() -> None:
    """Free what a reused Python worker remembers of the tokenizers, once all texts have their tokens."""
    if _aligner.cache_info().currsize:
        _aligner.cache_clear()
        gc.collect()  # an aligner and its memory refer to each other


def _tokenize(byte_level: str, pieces: bytes):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        aligner = _aligner(byte_level, pieces)
        for batch in slices(batches):
            with without_collector():
                sides = zip(*aligner(batch.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(_lists(side) for side in sides)], ["doc_id", "a", "b"])

    return tokenize


def _lists(encoded: tuple[bytes, ...]) -> pa.Array:
    stops = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4"), pa.int32()))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and where each list ends, counted from 0."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The linked IDs of every group, the first one in the upper half of the number."""
    a, b = _flat(batch.column("a"))[0], _flat(batch.column("b"))[0]
    return (a[a % 2 == 1] >> 1 << 32) | (b[b % 2 == 1] >> 1)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _forget_words()
    for batch in _few_rows(batches):
        links, counts = np.unique(_links(batch), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(links, pa.int64()), pa.array(counts, pa.int64())], ["link", "n"])


def _describe(known):
    """Writes out the groups of each text and sums up the corpus-wide counts of its links."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_words()
        links, counts, best = known.value
        written: dict[int, str] = {}
        for batch in _few_rows(batches):
            (a, a_stops), (b, b_stops) = (_flat(batch.column(name)) for name in ("a", "b"))
            found = np.searchsorted(links, _links(batch))
            # The tokens of a group stand together: those of the first tokenizer, then those of the second.
            a_group, b_group = (np.cumsum(side % 2) - side % 2 for side in (a, b))
            a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
            b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")
            tokens = np.empty(len(a) + len(b), np.int64)
            tokens[a_place], tokens[b_place] = a, b + (1 << 32)
            for token in np.unique(tokens).tolist():
                if token not in written:
                    mark = "," if token % 2 == 0 else ";" if token >> 32 else "|"
                    written[token] = str((token & 0xFFFFFFFF) >> 1) + mark
            texts = list(map(written.__getitem__, tokens.tolist()))
            groups = np.cumsum(a % 2)
            ends = np.concatenate([[0], groups])[a_stops]
            total, top = (np.concatenate([[0], np.cumsum(x[found])]) for x in (counts, best))
            size = lambda stops: np.diff(stops, prepend=0)
            both = a_stops + b_stops
            n_groups = size(ends)
            columns = [size(a_stops), size(b_stops), n_groups, n_groups, size(top[ends]), size(total[ends])]
            joined = ["".join(texts[i:j])[:-1] for i, j in zip([0, *both[:-1].tolist()], both.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in columns), pa.array(joined, pa.string())],
                [field.split()[0] for field in COLUMNS.split(", ")],
            )

    return describe


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``byte_level`` is the content of a vocabulary file of the ``tokenizers`` library and ``pieces`` that of a
    sentencepiece model. The first encodes a space and the text, the second the text, to which it adds the space.
    ``groups`` lists the IDs of all groups, such as ``a1,a2|b1;a3|b2,b3``. The count of a link is how often the
    corpus holds it: ``count_sum`` adds up the counts of the text's links, and ``n_best`` says how many
    are the most frequent ones of their second token, ties included.

    Null and empty texts, and those that one of the tokenizers does not render byte by byte, have no
    tokens. Rows that repeat an ID get a row each and count each; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tokens = saved(texts.mapInArrow(_tokenize(byte_level, pieces), "doc_id long, a array<int>, b array<int>"), "aligned-tokens")
    counted = tokens.select("a", "b").mapInArrow(_count_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow().sort_by("link")
    links, counts = (counted[name].to_numpy() for name in ("link", "n"))
    highest = np.zeros(1 + max((links & 0xFFFFFFFF).tolist(), default=0), np.int64)
    np.maximum.at(highest, links & 0xFFFFFFFF, counts)
    known = docs.sparkSession.sparkContext.broadcast((links, counts, (counts == highest[links & 0xFFFFFFFF]).astype(np.int64)))
    return tokens.mapInArrow(_describe(known), COLUMNS)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level 50k vocabulary and the 32k sentencepiece model divide every document, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    aligned = align_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]), byte_level, pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
