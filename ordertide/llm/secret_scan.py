"""Finds credentials in texts and tells them from harmless strings.

Candidates are long unbroken strings with a digit, every value after a secret's name and every password in a URL. A random forest
then removes false positives by the candidate's length, how often its characters
change kind, how much of it is made of common words, where the text comes from and the
words around it. It learns from labelled findings; by default these are the candidates
that rules can tell with near certainty, such as keys in a vendor's format on one side and plain
numbers or checksums on the other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.storage import joinable, saved
from ordertide.sources.tables import read_table

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}")
# Formats that vendors give their keys, and names that a value is a secret of.
VENDOR_KEY = re.compile(r"(AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}")
NAMED_SECRET = re.compile(r"(?i)(password|passwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s*[:=]\s*[\"']?$")
NAMED_VALUE = re.compile(
    r"(?i)(?:password|passwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s*[:=]\s*"
    r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|[\"']?([^\s\"']*[^\s\"'.,;:)\]}]))"
)
URL_PASSWORD = re.compile(r"://[^\s/:@]*:([^\s/]+)@")
# A named value that is no ordinary word or small number.
UNUSUAL = re.compile(r"(?s)(?=.*([0-9]|[a-z][A-Z])).{6,}")
HARMLESS = re.compile(r"[0-9/_+-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
NAMED_CHECKSUM = re.compile(r"(?i)(sha-?[0-9]*|md5|checksum|digest|commit)[\"']?\s*[:= ]\s*[\"']?$")

DICTIONARY_WORDS = 5_000
COMMON_WORD = re.compile(r"(?<![A-Za-z])[a-z]{4,6}(?![A-Za-z])")
PATH_CELLS, WORD_CELLS = 8, 32
# The forest learns from at most so many labelled findings of each kind.
LABELLED = 10_000
TREES, DEPTH = 30, 6
MASK = "[SECRET]"
_AROUND = 60


def _kind(character: str) -> int:
    return 0 if character.islower() else 1 if character.isupper() else 2 if character.isdigit() else 3


def _features(found: str, source: str | None, before: str, after: str, common: frozenset[str]) -> list[float]:
    kinds = [_kind(character) for character in found]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / max(1, len(found) - 1)
    spread = -sum(n / len(found) * log2(n / len(found)) for n in Counter(found).values())
    lowered, covered, place = found.lower(), 0, 0
    while place < len(found):
        width = next((w for w in (6, 5, 4) if lowered[place : place + w] in common), 0)
        covered, place = covered + width, place + (width or 1)
    cells = [0.0] * (PATH_CELLS + WORD_CELLS)
    cells[crc32((source or "").encode()) % PATH_CELLS] = 1.0
    for word in re.findall(r"\w+", before.lower())[-2:] + re.findall(r"\w+", after.lower())[:1]:
        cells[PATH_CELLS + crc32(word.encode()) % WORD_CELLS] = 1.0
    return [float(len(found)), changes, spread, kinds.count(2) / len(found), covered / len(found), *cells]


def _rule(found: str, before: str) -> float | None:
    """1 for what is surely a secret, 0 for what surely is none, else null."""
    if VENDOR_KEY.fullmatch(found) or NAMED_SECRET.search(before) and UNUSUAL.fullmatch(found):
        return 1.0
    return 0.0 if HARMLESS.fullmatch(found) or NAMED_CHECKSUM.search(before) else None


def _candidates(text: str) -> dict[tuple[int, int], bool]:
    """Start and stop of each candidate, and whether it is a password in a URL. Candidates may overlap."""
    spans = {match.span(): False for match in CANDIDATE.finditer(text)}
    spans.update((match.span(match.lastindex), False) for match in NAMED_VALUE.finditer(text))
    spans.update((match.span(1), True) for match in URL_PASSWORD.finditer(text))
    return spans


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch.column("text"):
            counts.update(COMMON_WORD.findall(text.as_py() or ""))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def _collect(common: frozenset[str]):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, source, text in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "source")), batch.column("text"), strict=True):
                text = text.as_py() or ""
                for (start, stop), in_url in _candidates(text).items():
                    found, before, after = text[start:stop], text[max(0, start - _AROUND) : start], text[stop : stop + _AROUND]
                    rows.append((doc_id, start, stop, _features(found, source, before, after, common), 1.0 if in_url else _rule(found, before)))
            columns = [list(column) for column in zip(*rows, strict=True)] or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], ["doc_id", "start", "stop", "features", "label"]
            )

    return collect


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per candidate: ``doc_id, start, stop, probability, is_secret``, with character positions.

    ``labelled`` holds findings that people have judged: ``doc_id, start, stop, label`` with
    label 1 for secrets. They take the place of the rules' labels. The forest judges every
    candidate; if there are no labels of one kind to learn from, labelled candidates keep
    theirs and the rest is left alone. Null texts hold nothing; a null source is one of its own.
    Rows that repeat an ID are scanned one by one; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    counted = texts.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    common = frozenset(row["word"] for row in counted.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect())
    found = saved(
        texts.mapInArrow(_collect(common), "doc_id long, start int, stop int, features array<double>, label double"), "candidates"
    )
    if labelled is not None:
        judged = labelled.select("doc_id", "start", "stop", F.col("label").cast("double").alias("label")).dropDuplicates(["doc_id", "start", "stop"])
        found = saved(found.drop("label").join(judged, ["doc_id", "start", "stop"], "left"), "candidates")
    found = found.withColumn("vector", array_to_vector("features"))
    kinds = [found.where(F.col("label") == label).orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(LABELLED) for label in (0, 1)]
    if any(kind.isEmpty() for kind in kinds):
        judged = found.withColumn("probability", F.coalesce("label", F.lit(0.0)))
    else:
        forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=11)
        model = forest.fit(saved(kinds[0].union(kinds[1]).select("features", "label"), "labelled").select(array_to_vector("features").alias("vector"), "label"))
        scored = model.transform(found.drop("features"))
        judged = scored.withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "start", "stop", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[SECRET]``; columns and rows stay as they are.

    Secrets belong to a row's ID, source and text together, so rows that repeat an ID, or have none, are each masked by their own.
    """
    own = F.xxhash64(id_col, source_col, text_col)
    texts = docs.select(own.alias("doc_id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    secrets = find_secrets(texts).where("is_secret")
    spans = secrets.groupBy(F.col("doc_id").alias("_secrets_of")).agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("_spans"))
    text = F.col(text_col)
    masked = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("place")),
        lambda done, span: F.struct(  # a span that overlaps the one before only makes it longer
            F.when((span["start"] < done["place"]), done["text"])
            .otherwise(F.concat(done["text"], F.substring(text, done["place"] + 1, span["start"] - done["place"]), F.lit(MASK))).alias("text"),
            F.greatest(span["stop"], done["place"]).alias("place"),
        ),
        lambda done: F.concat(done["text"], F.substring(text, done["place"] + 1, F.length(text))),
    )
    joined = docs.join(joinable(saved(spans, "secrets"), 100_000), own == F.col("_secrets_of"), "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(masked)).drop("_secrets_of", "_spans")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for credentials in all documents, and which of them are secrets."""
    return find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "source", "text"]))
