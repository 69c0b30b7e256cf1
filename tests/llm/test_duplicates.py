import random
import re
from hashlib import sha256

from ordertide.llm import line_dedup
from ordertide.llm.components import connected_components
from ordertide.llm.exact_dedup import exact_duplicates
from ordertide.llm.line_dedup import without_repeated_lines
from ordertide.llm.near_dedup import near_duplicates

WORDS = ["w" + "".join(chr(97 + int(digit)) for digit in str(i)) for i in range(400)]


def test_exact_duplicates_of_odd_rows(odd_docs):
    rows = exact_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {row["doc_id"]: row for row in rows}
    assert (by_id[2]["keep_id"], by_id[2]["group_size"], by_id[2]["kept"]) == (1, 2, False)
    assert by_id[4]["keep_id"] == by_id[5]["keep_id"] == 4
    assert by_id[6]["text_sha256"] == sha256(b" ").hexdigest()
    assert [row["kept"] for row in rows if row["doc_id"] == 9] == [True, True]
    assert by_id[None]["kept"]
    assert exact_duplicates(odd_docs.limit(0)).collect() == []


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = near_duplicates(odd_docs, width=2).collect()
    assert len(rows) == odd_docs.count()
    by_id = {row["doc_id"]: row for row in rows}
    assert by_id[2]["component_id"] == by_id[3]["component_id"] == 1
    assert [by_id[i]["n_shingles"] for i in (4, 5, 6, 7)] == [0, 0, 0, 1]
    assert all(by_id[i]["kept"] for i in (1, 4, 5, 6, 7, 8))
    assert by_id[9]["component_id"] == 8  # 12 of the 14 shingles of either
    assert near_duplicates(odd_docs.limit(0)).collect() == []


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(30):
        base = draw.choices(WORDS, k=60)
        for _ in range(draw.randint(1, 8)):
            copy = list(base)
            for _ in range(draw.randint(0, 8)):
                copy[draw.randrange(60)] = draw.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [set(zip(text.split(), text.split()[1:], strict=False)) for text in texts]
    lowest = list(range(len(texts)))
    for _ in texts:  # smallest ID over links until nothing changes
        before = list(lowest)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
        if before == lowest:
            break
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == dict(enumerate(lowest))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {row["node"]: row["root"] for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[i] for i in range(41)}) == len({found[i] for i in range(100, 140)}) == 1
    assert found[0] != found[100]


def _sequential(texts, least=8):
    """Lines that stay when texts are read in order and a line within one word, or character if short, of an earlier one goes."""
    earlier, result = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            plain = re.sub(r"\s+", " ", line.lower()).strip()
            words = plain.split(" ")
            words = words if len(words) >= least else [f"{character}|" for character in plain]
            digits = lambda words: [character for character in "".join(words) if character.isdecimal()]
            near = lambda other, words=words: digits(words) == digits(other) and any(
                words[:i] + words[i + a :] == other[:i] + other[i + b :]
                for a, b in ((0, 0), (1, 1), (1, 0), (0, 1))
                for i in range(max(len(words), len(other)))
            )
            if not plain or not (words in earlier or any(near(other) for other in earlier if min(len(words), len(other)) >= 8)):
                kept.append(line)
            earlier.append(words)
        result.append("\n".join(kept))
    return result


def test_repeated_lines_equal_a_sequential_reading(spark):
    draw = random.Random(5)
    bases = [draw.choices(WORDS, k=draw.randint(6, 14)) for _ in range(12)]
    texts = []
    for _ in range(25):
        lines = []
        for _ in range(4):
            line = list(draw.choice(bases))
            place = draw.randrange(len(line))
            change = draw.choice(["none", "none", "replace", "add", "remove", "swap"])
            if change in ("replace", "remove"):
                line[place : place + 1] = [draw.choice(WORDS)] if change == "replace" else []
            elif change == "add":
                line.insert(place, draw.choice(WORDS))
            elif change == "swap":
                line.append(line.pop(place))
            lines.append("  ".join(line) if draw.random() < 0.2 else " ".join(line).upper())
        texts.append("\n".join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["text"] for row in without_repeated_lines(docs).collect()}
    assert [found[i] for i in range(len(texts))] == _sequential(texts)


def test_short_lines_and_lines_without_spaces_go_too(spark):
    # Invented lines: exact copies, copies but for a character, a blank line and single letters.
    texts = ["Read more here\n\nYes\n小狗喜欢在大海边看见新房子\na b c d e f g h", "read  more here\n\nYet\n小狗喜欢在大海旁看见新房子\nabcdefgh", "Read more there\nyes\n孩子需要面包"]
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [row["text"] for row in sorted(found)] == [texts[0], "\nYet\nabcdefgh", "孩子需要面包"] == _sequential(texts)


def test_lines_with_different_digits_stay(spark):
    # Invented lines that state different facts, and one that repeats the first but for a word.
    texts = ["Total amount: 1250 EUR\nThe shop was closed all day on 12 March of that year", "Total amount: 1290 EUR\nThe shop was closed all day on 13 March of that year"]
    texts.append("The shop was shut all day on 12 March of that year")
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [row["text"] for row in sorted(found)] == [*texts[:2], ""] == _sequential(texts)


def test_repeated_lines_of_odd_rows(odd_docs):
    found = without_repeated_lines(odd_docs)
    assert found.columns == [*odd_docs.columns, "removed_lines"]
    texts = {row["doc_id"]: row["text"] for row in found.collect()}
    assert texts[4] is None
    assert texts[3] == ""
    assert texts[8].count("\n") == 1
    assert texts[None] == "a row without an ID of its own"
    assert without_repeated_lines(odd_docs.limit(0)).collect() == []


def test_line_variants_are_shuffled_once(spark):
    lines = spark.createDataFrame([(1, (1, 0), "a b c", 3), (2, (2, 0), "a x c", 3), (3, (3, 0), "d e f", 3)], "line long, first struct<doc_id:long,place:int>, words string, n long")
    near = line_dedup._near_repeats(lines)
    assert near._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(rest") == 1
    assert [row["line"] for row in near.collect()] == [2]
