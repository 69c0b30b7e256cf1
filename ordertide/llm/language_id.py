"""Language identification with a string kernel.

Two texts are as similar as the sets of character n-grams they contain, for all n up
to three at once: a blended spectrum of presences, normalised by the sizes of the
sets. A bounded number of landmark texts spans the kernel space (the Nyström method),
and ridge regression in that space learns one score per language against the
rest.

Grams are hashed into a fixed number of cells, so a text is a row of a presence
matrix, and the kernel against the landmarks, the projection and the regression
weights fold into one small matrix. Scoring a batch of texts is one matrix product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.sources.tables import read_table

LONGEST_GRAM = 3
CELLS = 2**15
# The model learns from at most so many texts of each language, and fewer if all languages together had more than ``TEXTS``.
TEXTS_PER_LANGUAGE = 200
TEXTS = 20_000
# At least one of each language.
LANDMARKS = 256
RIDGE = 1e-3
# Texts scored at a time: a presence matrix of 8 MB.
BATCH = 64
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _mark(points: np.ndarray, row: np.ndarray) -> None:
    """Set the cells of ``row`` for the grams of a text; characters other than letters count as one."""
    codes = np.where(_letters()[points], points, 32).astype(np.uint32)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    gram = np.zeros(len(codes), np.uint32)
    for n in range(min(LONGEST_GRAM, len(codes))):
        gram = (gram[: len(codes) - n] + codes[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        gram ^= gram >> np.uint32(15)
        row[gram % np.uint32(CELLS)] = 1


def _presences(texts: list[np.ndarray]) -> np.ndarray:
    """Presence rows of unit length."""
    rows = np.zeros((len(texts), CELLS), np.float32)
    for points, row in zip(texts, rows, strict=True):
        if len(points):
            _mark(points, row)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def fit_languages(texts: list[str], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages and, per gram cell, a weight for each."""
    names = sorted(set(languages))
    turns, met = [], Counter()
    for i in np.random.Generator(np.random.PCG64(7)).permutation(len(texts)):
        turns.append((met[languages[i]], i))
        met[languages[i]] += 1
    drawn = [i for _, i in sorted(turns)[: max(LANDMARKS, len(names))]]  # each language in turn
    landmarks = _presences([_points(texts[i]) for i in drawn])
    values, directions = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    useful = values > 1e-6 * values[-1]
    projection = landmarks.T @ (directions[:, useful] / np.sqrt(values[useful])).astype(np.float32)
    batches = (texts[start : start + BATCH] for start in range(0, len(texts), BATCH))
    mapped = np.vstack([_presences([_points(text) for text in batch]) @ projection for batch in batches]).astype(np.float64)
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    weight = 1 / np.array([met[name] for name in names])[np.searchsorted(names, languages)]
    gram = (mapped * weight[:, None]).T @ mapped + RIDGE * np.eye(mapped.shape[1])
    return names, (projection @ np.linalg.solve(gram, (mapped * weight[:, None]).T @ targets)).astype(np.float32)


def _classify(names: list[str], weights: np.ndarray):
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for start in range(0, len(batch), BATCH):
                points = [_points(text.as_py()) for text in batch.column("text")[start : start + BATCH]]
                known = [bool(names) and bool(_letters()[x].any()) for x in points]
                values = _presences(points) @ weights if names else np.zeros((len(points), 1), np.float32)
                best = values.argmax(axis=1)
                found += [names[i] if ok else UNKNOWN for i, ok in zip(best, known, strict=True)]
                # A regression value of 1 means the language, -1 the rest.
                scores += [float(np.clip((value + 1) / 2, 0, 1)) if ok else 0.0 for value, ok in zip(values.max(axis=1), known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return classify


def identify_languages(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per document: ``doc_id, held_out, lang_pred, score``.

    The model learns from the texts and languages of documents that are not held
    out: in each language the ``TEXTS_PER_LANGUAGE`` with the lowest hash of the ID, or as many as
    ``TEXTS`` leaves for each language, but at least one. Every whole text is then classified by
    its characters alone. A null text and one without a letter get ``und`` and a
    score of 0, as does every text if there is nothing to learn from. Rows that
    repeat an ID get a row each; other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    usable = rows.where(~F.col("held_out") & F.col("lang").isNotNull())
    usable = usable.where("text is not null")
    most = max(1, min(TEXTS_PER_LANGUAGE, TEXTS // max(1, usable.select("lang").distinct().count())))
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = usable.select("doc_id", "lang").withColumn("turn", F.row_number().over(draw))
    drawn = F.broadcast(drawn.where(F.col("turn") <= most).select("doc_id").distinct())
    sample = usable.join(drawn, "doc_id", "left_semi").select("doc_id", "text", "lang").orderBy("doc_id", "lang", "text").collect()
    names, weights = fit_languages([x["text"] for x in sample], [x["lang"] for x in sample]) if sample else ([], np.zeros((CELLS, 1), np.float32))
    return rows.select("doc_id", "text", "held_out").mapInArrow(
        _classify(names, weights), "doc_id long, held_out boolean, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is kept from the model to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]), held_out)
