import random

import pytest

from ordertide.llm.substring_dedup import WIDTH, without_repeated_passages


def expected(rows, width):
    """Compares every window with all earlier documents."""
    first, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            met = first.setdefault(tuple(words[i : i + width]), doc_id)
            if met != doc_id:
                gone[i : i + width] = [True] * width
        kept = " ".join(word.decode() for word, away in zip(words, gone, strict=True) if not away)
        result.append((doc_id, len(words), sum(gone), kept))
    return result


def found(docs, width=WIDTH):
    rows = without_repeated_passages(docs, width).collect()
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows), key=lambda row: (row[0] is None, row[0] or 0))


@pytest.mark.parametrize("width", [2, 7])
def test_equals_a_comparison_of_all_windows(spark, width):
    draw = random.Random(width)
    rows = [(i, " ".join(draw.choices("abc" if i % 3 else "ab", k=draw.randint(0, 30)))) for i in range(200)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string"), width) == expected(rows, width)


def test_odd_documents(spark, odd_docs):
    rows = [(row.doc_id, row.text) for row in odd_docs.collect()]
    assert found(odd_docs, 5) == expected(rows, 5)
    assert found(odd_docs) == expected(rows, WIDTH)


def test_a_passage_shared_by_long_texts_goes_from_the_later_one(spark):
    own = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = own("p", 60)
    rows = [(5, f"{own('a', 20_000)} {passage}\n{own('b', 9)}"), (7, f"{own('c', 30)}\t{passage} {own('d', 20_000)}"), (8, own("p", 49))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [row[:3] for row in found(docs)] == [(5, 20_069, 0), (7, 20_090, 60), (8, 49, 0)]


def test_no_documents(spark, odd_docs):
    assert found(odd_docs.limit(0)) == []
