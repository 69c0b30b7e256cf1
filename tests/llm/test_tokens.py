import os
import random
from array import array
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from ordertide.llm.bpe import BytePairCodec, encode_and_decode, encode_documents
from ordertide.llm.packing import ByteLevelTokenizer, byte_level_vocabulary, pack_documents, packed_documents, plan_sequences

TEXTS = ["a\u0558b \u1c89x \ua7cb\u0301 İI ΣΑΣ", "", " ", "Hello, WORLD's  end!", "Straße ΟΔΟΣ 1234 x\x1cy\x85z", "a<|endoftext|>b", "naïve\n\n\n  café 😀 it'll", "aaaaaaaaaaaaaaaaaaaaaaab" * 9]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _definition():
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_and_texts_equal_the_library():
    codec, library = BytePairCodec(_definition()), Tokenizer.from_file(_file("word_bpe_49k.json"))
    for text in TEXTS:
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(codec.encode(text)) == ids
        assert codec.decode(array("I", ids)) == library.decode(ids, skip_special_tokens=False)


def test_byte_level_ids_equal_the_library():
    tokenizer, library = ByteLevelTokenizer(byte_level_vocabulary()), Tokenizer.from_file(_file("byte_bpe_50k.json"))
    for text in TEXTS:
        assert list(array("I", tokenizer(text))) == library.encode(text, add_special_tokens=False).ids


def test_encoding_odd_rows(odd_docs):
    rows = {row["doc_id"]: row for row in encode_and_decode(odd_docs, _definition()).collect()}
    assert rows[4]["n_tokens"] == rows[5]["n_tokens"] == 0
    assert rows[4]["ids"] == [] and rows[4]["decoded"] == ""
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    for doc in odd_docs.collect():
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        assert rows[doc["doc_id"]]["ids"] == ids
        assert rows[doc["doc_id"]]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(odd_docs.limit(0), _definition()).collect() == []


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_pieces_fill_sequences_without_gaps(odd_docs, capacity):
    rows = pack_documents(odd_docs, byte_level_vocabulary(), capacity).collect()
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    for doc in odd_docs.collect():
        ids = [*library.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        own = [row for row in rows if row["doc_id"] == doc["doc_id"]]
        for row in own:
            assert row["ids"] == ids[row["start"] : row["start"] + row["length"]]
            assert row["length"] == capacity or row["piece"] == 0
        assert {row["start"] + row["length"] for row in own if row["piece"] == max(r["piece"] for r in own)} == {len(ids)}
    ends = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= capacity
    assert pack_documents(odd_docs.limit(0), byte_level_vocabulary(), capacity).collect() == []


def test_queries_return_digests_of_the_ids(spark, sf0001):
    docs = {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    tokenizer, codec = ByteLevelTokenizer(byte_level_vocabulary()), BytePairCodec(_definition())
    for row in packed_documents(spark, sf0001).collect():
        ids = tokenizer(docs[row["doc_id"]]) + bytes(4)
        assert row["ids_crc32"] == crc32(ids[4 * row["start"] : 4 * (row["start"] + row["length"])])
    for row in encode_documents(spark, sf0001).collect():
        ids = codec.encode(docs[row["doc_id"]])
        assert (row["ids_sha256"], row["decoded_sha256"]) == (sha256(ids.tobytes()).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest())


def test_plans_place_every_piece_once_and_waste_little():
    draw = random.Random(2)
    for capacity in (10, 50, 100):
        histogram = {}
        for _ in range(draw.randint(1, 3000)):
            length = min(capacity, int(draw.expovariate(3 / capacity)) + 1)
            histogram[length] = histogram.get(length, 0) + 1
        plan, ranks, used = plan_sequences(histogram, capacity), {}, {}
        for length, first, last, each, sequence, place in sorted(plan):
            assert first == ranks.get(length, 0)
            ranks[length] = last + 1
            for turn in range(last - first + 1):
                used.setdefault(sequence + turn // each, []).append((place + turn % each * length, length))
        assert ranks == histogram
        for pieces in used.values():
            assert sum(length for _, length in pieces) == max(start + length for start, length in pieces) <= capacity
        assert len(used) <= sum(length * n for length, n in histogram.items()) / capacity * 11 / 9 + 1
