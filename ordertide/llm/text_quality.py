"""Keeps documents that read like trusted text.

An interpolated Kneser-Ney model of word pairs is counted over every trusted text and
grows with it. In scripts without spaces each character is a word. The model is a table
of ``gram, value`` for words and pairs alike, spread over the cluster, and made such that
a text's log probability is the sum of its grams' values. So scoring is one join of the
grams of each document with the table. Grams that are met so often that they make up much
of any text are looked up in a table of bounded size before, which spares them the join.

A document's perplexity is compared with those of the trusted texts in its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.batches import bound_batches, slices
from ordertide.llm.storage import Temporary, joinable, saved
from ordertide.sources.tables import read_table

# A document is kept up to this quantile of the trusted texts in its language, and a margin beyond it.
QUANTILE = 0.99
MARGIN = 1.15
# One in so many trusted texts is kept out of the model and sets the threshold, because a model knows its own texts too well.
MEASURED = 5
# A text counts as if so many words of average trusted text preceded it, as a few words say little.
CREDIT = 10
# Most grams that are looked up without a join; 16 MB.
FREQUENT = 1_000_000
# A model of more words than are broadcast is made in so many parts, one after the other, so that only one part is shuffled at a time.
MODEL_PARTS = 8
# Likewise, grams that need a join are looked up for one part of the documents, and in one part of the model, at a time.
TEXT_PARTS, GRAM_PARTS = 3, 4
# Most words that are broadcast when the model is made.
FEW_WORDS = 100_000
# Characters that are words of their own: marks, and letters of scripts that put no spaces between words.
SINGLE = r"([\p{P}\p{S}\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _hash(word: str) -> int:
    return int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little", signed=True)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts and the text each is from. The hash of the empty word stands before each text and at the end."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), SINGLE, r" \1 ")
    lists = pc.utf8_split_whitespace(pc.replace_substring_regex(plain, r"\p{Nd}", "0"))
    words = lists.flatten().dictionary_encode()
    hashes = np.array([_hash(word) for word in words.dictionary.to_pylist()], np.int64)[words.indices.to_numpy()]
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    real = hashes != _hash("")
    hashes, text = hashes[real], text[real]
    starts = np.searchsorted(text, np.arange(len(texts) + 1))
    return np.insert(hashes, starts, _hash("")), np.insert(text, starts, np.arange(len(texts) + 1))


def _pairs(words: np.ndarray) -> np.ndarray:
    """The gram of each word but the last with the next one: the first hash, rotated by a bit, xor the second."""
    first = words[:-1].view(np.uint64)
    return ((first << np.uint64(1)) | (first >> np.uint64(63))).view(np.int64) ^ words[1:]


def _gram(first: str, second: str) -> Column:
    """The gram of a pair from the hashes of its words, as ``_pairs`` makes it."""
    return F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63)).bitwiseXOR(F.col(second))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, _ = _words(batch.column("text"))
        grams, places, counts = np.unique(_pairs(words), return_index=True, return_counts=True)
        columns = [grams, words[:-1][places], words[1:][places], counts]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["gram", "first", "second", "n"])


def _discount(rows: DataFrame) -> Column:
    """What Kneser-Ney smoothing takes from a count ``n``, by how many rows have counts of 1 to 4."""
    few = rows.groupBy().agg(*(F.sum((F.col("n") == i).cast("long")).alias(f"n{i}") for i in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (few[f"n{i}"] or 0 for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    discounts = [min(i, max(0.1, i - (i + 1) * y * after / of)) if of else 0.5 * i for i, of, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    discounts[0] = min(discounts[0], 0.95)  # a pair met once is still likelier than one never met
    return F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])


def _part(column: str, part: int, parts: int) -> Column:
    """Whether a hash is in one of several parts of about the same size."""
    return F.pmod(F.col(column), F.lit(parts)) == part


def kneser_ney(pairs: DataFrame, save: Callable[[DataFrame, str], DataFrame] = saved) -> tuple[DataFrame, float]:
    """``gram, n, value`` of every word and pair in ``pairs``, and the log probability of a word that is not there.

    ``pairs`` holds ``gram, first, second, n``. A text's log probability is that of as many unknown
    words, plus the values of its words and pairs. A word's value has two parts: how much likelier it is
    than an unknown one, and what is left for pairs never met when it comes first.
    """
    pairs = pairs.withColumn("discount", _discount(pairs))
    with Temporary(pairs.sparkSession) as scratch:
        # A word alone counts by the number of words it follows, not by how often it occurs.
        follows = scratch.saved(pairs.groupBy(F.col("second").alias("gram")).agg(F.count("*").alias("n")), "words")
        size = follows.agg(F.count("*").alias("words"), F.sum("n").alias("total"), F.sum(_discount(follows)).alias("freed")).first()
        unknown = size["freed"] / size["total"] / (size["words"] + 1) if size["total"] else 1.0
        alone = follows.select("gram", ((F.col("n") - _discount(follows)) / (size["total"] or 1) + unknown).alias("probability"))
        leads = pairs.groupBy(F.col("first").alias("gram")).agg(F.sum("n").alias("n"), F.sum("discount").alias("freed"))
        words = scratch.saved(alone.join(leads, "gram"), "words")
        first = joinable(words.select(F.col("gram").alias("first"), "freed"), FEW_WORDS)
        second = joinable(words.select(F.col("gram").alias("second"), "probability"), FEW_WORDS)
        share = ((F.col("n") - F.col("discount")) / F.col("freed")).alias("share")
        value = F.log(F.col("probability") / unknown) + F.log(F.col("freed") / F.col("n"))
        model = [save(words.select("gram", "n", value.alias("value")), "grams")]
        parts = MODEL_PARTS if size["words"] > FEW_WORDS else 1
        for part in range(parts):
            led = pairs.where(_part("gram", part, parts)).join(first, "first").select("gram", "second", "n", share)
            met = led.join(second, "second").select("gram", "n", F.log1p(F.col("share") / F.col("probability")).alias("value"))
            model.append(save(met, "grams"))
    return reduce(DataFrame.union, model), log(unknown)


def _often(model: DataFrame, most: int) -> int:
    """The least count that at most ``most`` grams reach."""
    sizes = model.groupBy(F.floor(4 * F.log2("n")).alias("size")).agg(F.count("*").alias("grams"), F.min("n").alias("least")).collect()
    least, grams = 1 << 62, 0
    for row in sorted(sizes, key=lambda row: -row["size"]):
        grams += row["grams"]
        if grams > most:
            break
        least = row["least"]
    return least


def _look_up(frequent, unknown: float):
    """Sums up the values of frequent grams and lists the others, by text."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = frequent.value
        for batch in slices(batches):
            words, text = _words(batch.column("text"))
            empty = pc.fill_null(pc.equal(batch.column("text"), ""), True).to_numpy(zero_copy_only=False)
            n_words = np.bincount(text, minlength=batch.num_rows + 1)[:-1]
            grams, text = np.concatenate([words[:-1], _pairs(words)]), np.concatenate([text[:-1], text[:-1]])
            places = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            found = known[places] == grams if len(known) else np.zeros(len(grams), bool)
            total = n_words * unknown + np.bincount(text[found], values[places[found]], batch.num_rows)
            grams, text = grams[~found], text[~found]
            order = np.lexsort((grams, text))
            grams, text = grams[order], text[order]
            new = np.flatnonzero(np.concatenate([[True], (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])])[: len(grams)])
            times = np.diff(np.append(new, len(grams)))
            rest = pa.StructArray.from_arrays([pa.array(grams[new], pa.int64()), pa.array(times, pa.int32())], ["gram", "times"])
            ends = pa.array(np.searchsorted(text[new], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "lang", "row")), pa.array(n_words - 1, pa.int64(), mask=empty), pa.array(total, pa.float64()), pa.ListArray.from_arrays(ends, rest)],
                ["doc_id", "lang", "row", "words", "known", "rest"],
            )

    return look_up


def log_probabilities(
    rows: DataFrame, model: DataFrame, unknown: float, frequent: int = FREQUENT, save: Callable[[DataFrame, str], DataFrame] = saved
) -> DataFrame:
    """``doc_id, lang, words, total`` for each of ``rows``, which hold ``doc_id, lang, text``; ``total`` is the text's log probability, ``words`` null for null and empty texts."""
    least = _often(model, frequent)
    table = model.where(F.col("n") >= least).select("gram", "value").toArrow().sort_by("gram")
    lookup = rows.sparkSession.sparkContext.broadcast((table["gram"].to_numpy(), table["value"].to_numpy()))
    rare = model.where(F.col("n") < least).select("gram", "value")
    text_parts, gram_parts = (1, 1) if rare.isEmpty() else (TEXT_PARTS, GRAM_PARTS)
    kinds = "doc_id long, lang string, row long, words long, known double, rest array<struct<gram: long, times: int>>"
    summed = []
    for text_part in range(text_parts):
        texts = rows.select("doc_id", "lang", F.xxhash64("doc_id", "text").alias("row"), "text").where(_part("row", text_part, text_parts))
        with Temporary(rows.sparkSession) as scratch:
            scanned = scratch.saved(texts.mapInArrow(_look_up(lookup, unknown), kinds), "scanned")
            # Rows of the same ID and text have their grams summed together.
            sums = scanned.select("row", F.lit(0.0).alias("value"), F.lit(1).alias("copies"))
            for part in range(gram_parts):
                asked = scanned.select("row", F.inline("rest")).where(_part("gram", part, gram_parts))
                found = asked.join(rare.where(_part("gram", part, gram_parts)), "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("value")).alias("value"))
                sums = sums.union(scratch.saved(found, "found").select("row", "value", F.lit(0)))
            rest = sums.groupBy("row").agg((F.sum("value") / F.sum("copies")).alias("others"))
            total = (F.col("known") + F.col("others")).alias("total")
            summed.append(save(scanned.drop("rest").join(rest, "row").select("doc_id", "lang", "words", total), "log-probabilities"))
    return reduce(DataFrame.union, summed)


def classify_quality(
    docs: DataFrame, labels: DataFrame, trusted: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per document: ``doc_id, lang, perplexity, threshold, kept``.

    The trusted texts are the whole texts of all documents whose row in ``labels``
    (``doc_id`` and what ``trusted`` needs) is trusted. One in ``MEASURED`` sets the
    thresholds and the model learns from the others. A document is kept if its perplexity
    is at most ``MARGIN`` times the ``QUANTILE`` of the measured texts in its language; a language without any takes the threshold over all languages. Null and
    empty texts have no perplexity and are not kept. Without trusted text, all others are
    kept. Rows that repeat an ID get a row each; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    good = labels.where(trusted).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    good = joinable(saved(good, "trusted"))
    measured = F.pmod(F.xxhash64("doc_id"), F.lit(MEASURED)) == 0
    trusted_texts = rows.where(~measured).join(good, "doc_id", "left_semi").select("text")
    counted = trusted_texts.mapInArrow(_count, "gram long, first long, second long, n long")
    with Temporary(docs.sparkSession) as scratch:
        with Temporary(docs.sparkSession) as counts:
            # The two words of a pair give its gram, which is not shuffled with them.
            pairs = counts.saved(counted.groupBy("first", "second").agg(F.sum("n").alias("n")), "pairs")
            model, unknown = kneser_ney(pairs.withColumn("gram", _gram("first", "second")), scratch.saved)
        summed = log_probabilities(rows, model, unknown)
    average = F.sum("total") / F.sum("words")
    usual = summed.where(measured & F.col("words").isNotNull()).join(good, "doc_id", "left_semi").agg(average.alias("usual")).first()["usual"] or 0.0
    perplexity = F.exp(-(F.col("total") + CREDIT * usual) / (F.col("words") + CREDIT))
    scored = summed.select("doc_id", "lang", perplexity.alias("perplexity"))
    known = scored.where(measured).join(good, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN
    by_language = known.where("lang is not null").groupBy("lang").agg(limit.alias("own"))
    overall = F.broadcast(known.agg(limit.alias("overall")))
    return (
        scored.join(by_language, "lang", "left").crossJoin(overall)
        .withColumn("threshold", F.coalesce("own", "overall", F.lit(float("inf"))))
        .select("doc_id", "lang", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether it is kept."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    return classify_quality(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]), labels, F.col("quality") == 1)
