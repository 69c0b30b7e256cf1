import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm.line_dedup import without_repeated_lines
from ordertide.llm.storage import SHUFFLE_CLEANUP, Temporary, saved
from ordertide.llm.text_quality import _gram, _pairs, classify_quality
from ordertide.streaming import workdir


@pytest.fixture
def folder(tmp_path, monkeypatch):
    """A shared folder that no other test writes to."""
    monkeypatch.setattr(workdir, "shared_root", lambda spark: str(tmp_path))
    return tmp_path / "ordertide"


def shuffle_bytes(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).length() for i in range(files.size()) if "shuffle" in files.apply(i).getName())


def names(folder):
    return sorted(path.name.rsplit("-", 1)[0] for path in folder.iterdir())


def test_saved_tables_leave_no_shuffle_files(spark):
    before = shuffle_bytes(spark)
    table = saved(spark.range(300_000).groupBy(F.xxhash64("id").alias("hash")).count(), "hashes")
    until = time.monotonic() + 10
    while shuffle_bytes(spark) > before and time.monotonic() < until:  # they are removed in the background
        time.sleep(0.2)
    assert shuffle_bytes(spark) <= before
    assert table.count() == 300_000
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_temporary_tables_go_and_others_stay(spark, folder):
    lasting = saved(spark.range(3), "lasting")
    with Temporary(spark) as scratch:
        assert scratch.saved(spark.range(5), "brief").count() == 5
        assert names(folder) == ["brief", "lasting"]
    assert names(folder) == ["lasting"]
    assert lasting.count() == 3


def test_classifier_keeps_only_what_its_result_reads(spark, folder):
    docs = spark.createDataFrame([(i, f"some plain words and {i} more", "en") for i in range(40)], "doc_id long, text string, lang string")
    found = classify_quality(docs, docs.select("doc_id"), F.lit(True))
    assert names(folder) == ["log-probabilities", "trusted"]
    assert found.count() == 40


def test_line_dedup_keeps_only_the_places_of_repeats(spark, folder):
    docs = spark.createDataFrame([(i, f"the same line in all of them\nline of {'abcdefghij'[i]}") for i in range(10)], "doc_id long, text string")
    found = without_repeated_lines(docs)
    assert names(folder) == ["repeated-lines"]
    assert found.where("removed_lines > 0").count() == 9


def test_gram_of_two_words_equals_that_of_texts(spark):
    words = np.array([-(2**63), 2**63 - 1, -1, 0, 12345678901234567, -98765432109876543], np.int64)
    pairs = spark.createDataFrame([(int(a), int(b)) for a, b in zip(words, words[1:])], "first long, second long")
    assert {row[0] for row in pairs.select(_gram("first", "second")).collect()} == set(_pairs(words).tolist())
