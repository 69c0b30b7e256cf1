import pytest

# Made up for the tests: copies, near copies, nulls, blanks and a text of one long line.
LONG = "one two three four five six seven eight nine ten eleven twelve"
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "en", "a", 1),
    (2, "The  quick brown fox jumps\tover the lazy dog near the old river bank today", "en", "a", 1),
    (3, "The quick brown fox jumps over the lazy dog near the old river bank tonight", "en", None, 1),
    (4, None, "en", "b", None),
    (5, "", None, "b", 0),
    (6, " \n\t ", "en", "b", 4),
    (7, "Short", "de", "b", 5),
    (8, LONG + "\n" + LONG + "\nanother line", None, "c", 1),
    (9, " ".join([LONG] * 400), "en", "c", 1),
    (9, " ".join([LONG] * 400), "en", "c", 1),
    (None, "a row without an ID of its own", "fr", "c", 1),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with every oddity, and columns named like those the operators add."""
    rows = [(*row, "x", 0, "y") for row in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, node int, words string")
