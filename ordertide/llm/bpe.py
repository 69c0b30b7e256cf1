"""Byte-pair encoding of texts and decoding of token IDs.

A word starts as a doubly linked list of symbols. A priority queue holds the rank
of every adjacent pair that can merge; the best pair merges, its neighbours get
new entries, and entries whose symbols have changed since are skipped when they
come up. Most words of a corpus repeat, so each Python worker remembers the words
it has met, up to a bounded number.

The vocabulary file is one of the ``tokenizers`` library's JSON format for a
lower-casing BPE with word ends. It travels to the executors inside the tasks, so
only the machine that starts the job needs the file.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.llm.batches import bound_batches, slices, without_collector
from ordertide.llm.vocabulary import NOT_SPACE, SPACE, RememberedWords, byte_letters, id_lists, of_ids
from ordertide.sources.tables import read_table


class BytePairCodec:
    """Encodes texts to token IDs and decodes IDs to text, as the vocabulary file lays down."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"] or ""
        self._tokens = {i: token for token, i in vocabulary.items()}
        self._special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self._tokens.update((i, token) for token, i in self._special.items())
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._ranks, self._merged = {}, []
        for rank, (left, right) in enumerate(parts["model"]["merges"]):
            self._ranks[vocabulary[left], vocabulary[right]] = rank
            self._merged.append(vocabulary[left + right])
        self._inner = [vocabulary[letter] for letter in byte_letters()]
        self._final = [vocabulary[letter + end] for letter in byte_letters()]
        steps = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", SPACE)
        self._words = regex.compile(steps).findall
        self._spaces = regex.compile(f"[{SPACE}]+")
        known = RememberedWords(self._encode_word)
        # White space always ends a word, so texts are looked up by the stretches between it.
        self._stretches = RememberedWords(lambda stretch: b"".join(map(known.__getitem__, self._words_of(stretch))))
        library = Tokenizer.from_str(definition)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}

    def _words_of(self, stretch: str) -> list[str]:
        """Lower-cased words. Beyond ASCII, letters and their cases are those of the library's Unicode version, not Python's."""
        if stretch.isascii():
            return self._words(stretch.lower())
        return [bytes(map(self._byte_of.__getitem__, word)).decode() for word, _ in self._split(self._normalize(stretch))]

    def _encode_word(self, word: str) -> bytes:
        data, rank_of = word.encode("utf-8"), self._ranks.get
        symbols = [self._inner[byte] for byte in data]
        symbols[-1] = self._final[data[-1]]
        last = len(symbols) - 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        ranks = [*map(rank_of, zip(symbols, symbols[1:], strict=False)), None]  # of the pair that starts here, if it can merge
        queue = [(rank, place) for place, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, place = heappop(queue)
            if ranks[place] != rank:
                continue  # one of its symbols has merged since
            gone = after[place]
            symbols[place], symbols[gone], ranks[gone] = self._merged[rank], None, None
            after[place] = following = after[gone]
            ranks[place] = None
            if following <= last:
                before[following] = place
                ranks[place] = rank = rank_of((symbols[place], symbols[following]))
                if rank is not None:
                    heappush(queue, (rank, place))
            previous = before[place]
            if previous >= 0:
                ranks[previous] = rank = rank_of((symbols[previous], symbols[place]))
                if rank is not None:
                    heappush(queue, (rank, previous))
        return array("I", [symbol for symbol in symbols if symbol is not None]).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        stretches = self._spaces.split(text) if any(map(text.__contains__, NOT_SPACE)) else text.split()
        return b"".join(map(self._stretches.__getitem__, stretches))

    def encode(self, text: str) -> array:
        """Token IDs; the strings of special tokens become their IDs."""
        if self._split_special and self._split_special.search(text):
            parts = [
                array("I", [self._special[part]]).tobytes() if part in self._special else self._encode_plain(part)
                for part in self._split_special.split(text)
            ]
            return array("I", b"".join(parts))
        return array("I", self._encode_plain(text))

    def decode(self, ids: array) -> str:
        """The tokens' vocabulary strings, one space between them."""
        return " ".join(map(self._tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _codec(definition: str) -> BytePairCodec:
    """One for all tasks of a Python worker, so that it keeps the words it knows."""
    return BytePairCodec(definition)


def _encode_batches(definition: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in slices(batches):
            counts, all_ids, decoded = [], [], []
            with without_collector():
                for text in batch.column("text"):
                    ids = codec.encode(text.as_py() or "")
                    counts.append(len(ids))
                    all_ids.append(ids.tobytes())
                    decoded.append(codec.decode(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), id_lists(all_ids), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    return encode


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids, decoded``.

    ``vocabulary`` is the content of a vocabulary file. ``ids`` are the token IDs
    and ``decoded`` is the text that they decode to. Null texts count as empty and have no
    tokens. Rows that repeat an ID get a row each; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_encode_batches(vocabulary), "doc_id long, n_tokens long, ids array<int>, decoded string")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the lower-casing 49k vocabulary and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``ids_sha256`` is taken over the IDs as little-endian 32-bit integers, ``decoded_sha256`` over the UTF-8 text.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    encoded = encode_and_decode(read_table(spark, data_dir, "documents", ["doc_id", "text"]), vocabulary)
    ids_sha256 = of_ids(lambda ids: sha256(ids).hexdigest(), "string")("ids")
    return encoded.select("doc_id", "n_tokens", ids_sha256.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
