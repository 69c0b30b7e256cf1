import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordertide.llm.alignment import align_tokens
from ordertide.llm.vocabulary import byte_letters

# Made up: characters that one of the tokenizers splits, changes or takes for a mark.
PARTS = ["word", "ing", "'s", "é", "漢", "字", "😀", "ß", "ﬁ", "ा", "‍", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "\x00", "▁", "<s>", "<|endoftext|>", "<0x0A>", "7", "."]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as first, open(f"{folder}/piece_bpe_32k.model", "rb") as second:
        return first.read(), second.read()


def expected(texts, files):
    """Encodes whole texts and compares where the decoded bytes of all tokens end."""
    first, second = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    split = []
    for text in texts:
        a = [(i, bytes(map(byte_of.get, first.id_to_token(i)))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        if any(b"".join(x[1] for x in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        groups, left, right = [], 0, 0
        while a or b:
            (side, size) = (a, left) if left <= right and a else (b, right)
            if left == right:
                groups.append(([], []))
            token, data = side.pop(0)
            groups[-1][side is b].append(token)
            left, right = (left + len(data), right) if side is a else (left, right + len(data))
        split.append(groups)
    counts = Counter((g[0][-1], g[1][-1]) for groups in split for g in groups)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    links = [[(g[0][-1], g[1][-1]) for g in groups] for groups in split]
    return [
        (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(groups),
         sum(counts[x] == highest[x[1]] for x in own), sum(counts[x] for x in own), ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups))
        for groups, own in zip(split, links, strict=True)
    ]


def test_equals_whole_texts_compared_by_bytes(spark, files):
    draw = random.Random(3)
    texts = [None, "", " ", "plain words and wordings"] + ["".join(draw.choices(PARTS, k=draw.randint(1, 25))) for _ in range(400)] + ["long words " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(align_tokens(docs, *files).collect())
    assert [tuple(row)[1:] for row in got] == expected(texts, files)


def test_odd_documents_and_no_documents(spark, odd_docs, files):
    rows = odd_docs.collect()
    got = align_tokens(odd_docs, *files).collect()
    key = lambda row: (str(row[0]), row[1:])
    assert sorted((tuple(row) for row in got), key=key) == sorted(((row.doc_id, *x) for row, x in zip(rows, expected([row.text for row in rows], files), strict=True)), key=key)
    assert align_tokens(odd_docs.limit(0), *files).count() == 0
