"""Removes lines that repeat an earlier line of the corpus, up to one word or character.

Lines are compared after lower-casing and with white space evened out: as words, or as characters
if they have few words, as short lines and those of scripts without spaces do. Below, word means either.
Exact repeats are found by hash. For the rest, every line emits the hash of what
remains when one word is deleted; two lines one word apart share such a variant, or
one is a variant of the other. Within a variant only the earliest line is of interest,
so groups of any size cost one comparison per member, and each comparison is then
verified on the words themselves.

Few lines of a corpus have a near copy, and variants are many. A single edit leaves
the first or the second half of a line intact, so only lines that share a half with a
different line emit variants; this loses none.

Lines with different digits state different facts, so they are never near repeats: all hashes but
that of the whole line cover the line's digits too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.storage import Temporary, joinable, joinable_by_size, saved
from ordertide.sources.tables import read_table

# Lines of fewer words are compared by character.
LEAST_WORDS = 8
# In shorter lines one character makes another word, so only exact repeats count.
LEAST_CHARACTERS = 8


def _plain(text: Column) -> Column:
    """Lower-cased text with one space for each stretch of white space within a line. Few texts need the costly replacement."""
    uneven = F.lit(False)
    for space in ("  ", "\t", "\r", "\x0b", "\f"):
        uneven |= F.contains(text, F.lit(space))
    return F.lower(F.when(uneven, F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " ")).otherwise(text))


def _characters(words: Column) -> Column:
    """Each character as a word of its own, marked so that it equals no word of a text."""
    return F.trim(F.regexp_replace(F.translate(words, " ", "\x02"), "(?s)(.)", "$1\x01 "))


def _digits(words: str) -> str:
    """SQL for the digits of a line, of any script."""
    return rf"regexp_replace({words}, r'\P{{Nd}}+', '')"


def _without(words: str, place: str) -> str:
    """SQL for the text ``words`` of ``n`` words less the one at ``place``; all of it if ``place`` is -1."""
    return (
        f"if({place} < 0, {words}, trim(concat(substring_index({words}, ' ', {place}), ' ', "
        f"substring_index({words}, ' ', {place} + 1 - n))))"
    )


def _suspects(lines: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Hashes of the lines that share a half with another line."""
    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("least"), F.max("line").alias("most")).where("least != most").select("half")
    return save(halves.join(joinable(save(shared, "halves")), "half", "left_semi").select("line").distinct(), "suspects")


def _near_repeats(texts: DataFrame) -> DataFrame:
    """``line, earlier``: each line that is one word apart from an earlier one, of ``line, first, words, n``."""
    # A generator of its own finds the digits once for each line; in the one below they would be found for each variant.
    with_digits = texts.select("line", "first", "words", "n", F.explode(F.array(F.expr(_digits("words")))).alias("digits"))
    places = with_digits.select("*", F.explode(F.expr("sequence(-1, n - 1)")).alias("place"))
    # Variants take many times the room of their lines, so they are shuffled once, and all comparisons are made where they meet.
    variants = places.select("line", "first", "place", F.expr(f"xxhash64({_without('words', 'place')}, digits)").alias("rest")).repartition("rest")
    entry, same_rest = F.struct("first", "line", "place"), Window.partitionBy("rest")
    met = variants.select(
        "*",
        F.min(entry).over(Window.partitionBy("rest", "place")).alias("replaced"),
        F.min(F.when(F.col("place") < 0, entry)).over(same_rest).alias("whole"),
        F.min(F.when(F.col("place") >= 0, entry)).over(same_rest).alias("longer"),
    )
    # A whole line meets lines with a word more; a shortened one meets a whole line, or lines shortened at the same place.
    partner = F.when(F.col("place") < 0, F.col("longer")).otherwise(F.least("whole", "replaced"))
    pairs = (
        met.withColumn("partner", partner)
        .where(F.col("partner.first") < F.col("first"))
        .select("line", "place", F.col("partner.line").alias("earlier"), F.col("partner.place").alias("earlier_place"))
    )
    mine = texts.select("line", F.col("words").alias("words"), "n")
    mine = pairs.join(mine, "line").select("line", "earlier", "earlier_place", F.expr(_without("words", "place")).alias("own_rest"))
    theirs = texts.select(F.col("line").alias("earlier"), "words", "n")
    verified = mine.join(theirs, "earlier").where(F.expr(f"own_rest = {_without('words', 'earlier_place')}"))
    return verified.select("line").distinct()


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, save: Callable[[DataFrame, str], DataFrame] = saved
) -> DataFrame:
    """``doc_id, places``: the lines of each document, from 0, that repeat an earlier one.

    Earlier means a smaller document ID, or a line further up. The result reads tables that were written with ``save``.
    """
    exploded = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.posexplode(F.split(_plain(F.col(text_col)), "\n", -1)).alias("place", "line")
    ).select("doc_id", "place", F.trim("line").alias("words"))
    count = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit(""))) + 1
    worded = exploded.where("words != ''").withColumn("n", count).withColumn("characters", F.length("words"))
    worded = worded.withColumn("digits", F.expr(_digits("words")))

    def halves_of(n: str, *parts: tuple[str, str]) -> Column:
        sizes = (f"cast(({n} - 1) / 2 as int)", f"cast(({n} - 2) / 2 as int)")
        return F.array_distinct(F.array(*(F.expr(f"xxhash64('{side}', {size}, {part.format(size)}, digits)") for size in sizes for side, part in parts)))

    by_word = halves_of("n", ("start", "substring_index(words, ' ', {})"), ("end", "substring_index(words, ' ', -({}))"))
    by_character = halves_of("characters", ("first", "left(words, {})"), ("last", "right(words, {})"))
    halves = F.when(F.col("n") >= least_words, by_word).when(F.col("characters") >= LEAST_CHARACTERS, by_character)
    lines = save(worded.select("doc_id", "place", F.xxhash64("words").alias("line"), halves.alias("halves")), "lines")
    firsts = save(lines.groupBy("line").agg(F.min(F.struct("doc_id", "place")).alias("first")), "firsts")

    suspects = firsts.join(_suspects(lines, save), "line").select(
        F.col("first.doc_id").alias("doc_id"), F.col("first.place").alias("place"), F.col("line").alias("hash"), "first"
    )
    suspected = exploded.join(joinable(save(suspects, "suspects")), ["doc_id", "place"])
    texts = save(
        suspected.select(F.col("hash").alias("line"), "first", F.when(count < least_words, _characters(F.col("words"))).otherwise(F.col("words")).alias("words"))
        .withColumn("n", count).dropDuplicates(["line"]),
        "suspect-texts",
    )
    near = _near_repeats(texts).select("line", F.lit(True).alias("near"))

    judged = lines.select("doc_id", "place", "line").join(firsts, "line").join(joinable(save(near, "near-repeats")), "line", "left")
    repeats = judged.where(F.col("near") | (F.struct("doc_id", "place") != F.col("first")))
    return repeats.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and their number in ``removed_lines``.

    A line goes if an earlier line of the corpus has the same words, or the same but for one
    word added, removed or replaced; the earliest stays. Lines of fewer than ``least_words``
    words may differ in one character instead, if they have ``LEAST_CHARACTERS`` or more.
    Lines whose digits differ, such as numbered headings, dates and amounts, both stay.
    Blank lines, all other lines and the order of lines stay as they are, and a document that
    loses every line keeps its row with an empty text. Null texts stay null. Rows
    that repeat an ID lose the same lines; rows without an ID are left alone. The other
    columns pass through; one named ``removed_lines`` is replaced.
    """
    with Temporary(docs.sparkSession) as scratch:
        places = saved(repeated_lines(docs, id_col, text_col, least_words, scratch.saved), "repeated-lines")
    # Numbers of lines take little room beside the texts, which are shuffled only if the numbers are too many to broadcast.
    places = joinable_by_size(places.select(F.col("doc_id").alias("_repeats_of"), F.col("places").alias("_places")), 40 + 8 * F.size("_places"))
    # Bound as a variable, the lines are split once and each is picked by its place.
    kept = F.transform(
        F.array(F.split(F.col(text_col), "\n", -1)),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_places"), lambda place: F.get(lines, place)), "\n"
        ),
    )[0]
    return (
        docs.drop("removed_lines").join(places, F.col(id_col) == F.col("_repeats_of"), "left")
        .withColumn(text_col, F.when(F.col("_places").isNull(), F.col(text_col)).otherwise(kept))
        .withColumn("removed_lines", F.coalesce(F.size("_places"), F.lit(0)))
        .drop("_repeats_of", "_places")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return without_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
