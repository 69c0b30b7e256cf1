import os
import random

from pyspark.sql import functions as F

from ordertide.llm.chat import rotate_perspectives
from ordertide.llm.language_id import identify_languages
from ordertide.llm.secret_scan import MASK, find_secrets, mask_secrets
from ordertide.llm.text_quality import _count, classify_quality, kneser_ney, log_probabilities
from ordertide.llm.vector_search import nearest_vectors


def test_every_participant_is_the_assistant_once(spark):
    # Invented dialogues: three speakers, nulls, a repeated turn and a text that looks like a mark.
    rows = [(1, 0, "ann", "hi"), (1, 1, "bob", "<|end|>"), (1, 1, "bob", "<|end|>"), (1, 2, None, None), (None, None, "eve", "alone")]
    rows += [(2, 50 * i, "ann" if i % 2 else "bob", str(i)) for i in range(600)]
    rows += [(3, 0, "system", "be kind"), (3, 1, "ann", "yes"), (4, 0, "system", "alone")]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    views = {(row["conv_id"], row["perspective"]): row for row in found}
    assert set(views) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "eve"), (2, "ann"), (2, "bob"), (3, "ann")}
    assert views[3, "ann"]["text"] == "<|system|>be kind<|end|><|assistant|>yes<|end|>"
    assert views[1, "ann"]["text"].startswith("<|assistant|>hi<|end|><|user name=bob|>< |end|><|end|>")
    bob = views[1, "bob"]
    assert [bob["text"][span["start"] : span["stop"]] for span in bob["learned"]] == ["< |end|><|end|>"] * 2
    parts = sorted((row["part"], row["n_messages"]) for row in found if (row["conv_id"], row["perspective"]) == (2, "ann"))
    assert parts == [(0, 512), (1, 88)]


def test_dialogues_of_empty_tables_and_with_other_columns(spark):
    # Invented dialogue; the other columns have names that the operator uses itself.
    rows = spark.createDataFrame([(1, 0, "ann", "hi", 5, "x")], "conv_id long, turn long, role string, text string, part long, speaker string")
    assert [row["text"] for row in rotate_perspectives(rows).collect()] == ["<|assistant|>hi<|end|>"]
    assert rotate_perspectives(rows.limit(0)).collect() == []


def test_secrets_are_masked_and_numbers_are_not(spark):
    # Invented credentials.
    draw = random.Random(4)
    key = lambda: "AKIA" + "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZ", k=10)) + "".join(draw.choices("23456789", k=6))
    rows = []
    for i in range(60):
        secret, number = key(), str(draw.randrange(10**15, 10**16))
        rows.append((i, f"the key {secret} opens it, order {number} does not", secret, number))
    docs = spark.createDataFrame([(i, text, "web", 0) for i, text, *_ in rows], "doc_id long, text string, source string, start int")
    texts = {row["doc_id"]: row["text"] for row in mask_secrets(docs).collect()}
    for i, text, secret, _ in rows:
        assert texts[i] == text.replace(secret, MASK)


def test_named_values_and_passwords_in_urls_are_masked(spark):
    # Invented credentials.
    draw = random.Random(9)
    forms = ['password = "{}"', "password: {}", 'api_key = "{}"', "postgres://admin:{}@db/prod"]
    secrets = ["P@ssw0rd!2024", "hunter2", "qWmZxKfRtYpLsNvBhGjD", "S3cr3t!"]
    rows = [(i, f"order {draw.randrange(10**15, 10**16)} and {forms[i % 4]} are here", secrets[i % 4]) for i in range(80)]
    docs = spark.createDataFrame([(i, text.format(secret), "web") for i, text, secret in rows], "doc_id long, text string, source string")
    texts = {row["doc_id"]: row["text"] for row in mask_secrets(docs).collect()}
    assert texts == {i: text.format(MASK) for i, text, _ in rows}


def test_secrets_of_rows_that_share_an_id_or_have_none(spark):
    # Invented credentials.
    secret, harmless = "password = hunter2024x", "order 1234567890123456 has come at last"
    docs = spark.createDataFrame([(1, secret, "web"), (1, harmless, "web"), (None, secret, "web")], "doc_id long, text string, source string")
    assert sorted(row["text"] for row in mask_secrets(docs).collect()) == [harmless, *[f"password = {MASK}"] * 2]


def test_secret_scan_of_odd_rows(odd_docs):
    assert find_secrets(odd_docs).collect() == []
    assert mask_secrets(odd_docs).exceptAll(odd_docs).collect() == []
    assert find_secrets(odd_docs.limit(0)).collect() == []


def test_nearest_vectors_equal_all_products(spark):
    draw = random.Random(6)
    vectors = [(i, [draw.uniform(-1, 1) for _ in range(9)]) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 320)]
    odd = [(400, None), (401, [None] * 9), (402, [float("nan")] * 9), (403, [1.0]), (None, vectors[1][1])]
    found = nearest_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    scaled = {i: [int(256 * x // 1) for x in vector] for i, vector in vectors}
    expected = []
    for i in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(scaled[i], scaled[j], strict=True)), j) for j in scaled if j != i)[:5]
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores)]
    assert sorted(map(tuple, found)) == expected


def test_large_components_take_part(spark):
    vectors = [(0, [1.0, 2.0]), (1, [70000.5, 1.0]), (2, [1e300, -1.0]), (3, [-1e308, 0.0]), (4, [0.5, 0.5]), (5, []), (6, [])]
    found = nearest_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id").isin(0, 1, 5), k=3).collect()
    best = {(row["query_id"], row["rank"]): (row["vec_id"], row["score"]) for row in found}
    assert best[0, 1] == (2, 2**63 - 1)
    assert best[0, 2] == (1, 256 * 70000 * 256 + 128 * 256 + 256 * 512)
    assert best[1, 3] == (4, (256 * 70000 + 128) * 128 + 256 * 128)
    assert best[5, 1] == (6, 0)
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, width long"), F.col("vec_id") > 0).collect() == []


def test_every_language_is_learned(spark):
    # Invented texts: 150 languages, each with an alphabet of its own, and one that is much more frequent.
    text = lambda i, draw: " ".join("".join(draw.choices([chr(0x4E00 + 20 * i + j) for j in range(20)], k=5)) for _ in range(20))
    draw = random.Random(3)
    rows = [(n, text(i, draw), f"l{i}") for n, i in enumerate([*range(150)] * 3 + [0] * 300)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 150).where("held_out").collect()
    assert sum(row["lang_pred"] == f"l{row['doc_id']}" for row in found) > 140


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = identify_languages(docs, F.col("doc_id") % 4 == 1).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_of_odd_rows(odd_docs):
    rows = {row["doc_id"]: row for row in identify_languages(odd_docs, F.col("doc_id") == 1).collect()}
    assert [rows[i]["lang_pred"] for i in (4, 5, 6)] == ["und"] * 3
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    assert identify_languages(odd_docs.limit(0), F.lit(False)).collect() == []


def test_quality_separates_labelled_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    # The model sees half of the good documents; the other half measures it.
    seen = (F.col("quality") == 1) & (F.col("doc_id") % 2 == 0)
    unseen = labels.where(F.col("doc_id") % 2 == 1)
    kept = classify_quality(docs, labels, seen).join(unseen, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    shares = {row["quality"]: row["share"] for row in kept}
    assert shares[1] > 0.95
    assert shares[0] < 0.25


def test_quality_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (3, 1), (8, 1), (None, 1)], "doc_id long, quality int")
    rows = {row["doc_id"]: row for row in classify_quality(odd_docs, labels, F.col("quality") == 1).collect()}
    assert not rows[4]["kept"] and not rows[5]["kept"] and rows[1]["kept"]
    assert classify_quality(odd_docs.limit(0), labels, F.col("quality") == 1).collect() == []
    assert all(row["kept"] for row in classify_quality(odd_docs.where("text > ' '"), labels.limit(0), F.col("quality") == 1).collect())


def test_quality_sees_salad_of_letters_and_words_in_any_script(spark):
    # Invented texts: sentences of a small grammar, then their letters and their words in random order.
    draw = random.Random(8)
    parts = {
        "el": (["ο σκύλος", "η γάτα", "το παιδί"], ["βλέπει", "ακούει", "θέλει"], ["το σπίτι", "τη θάλασσα", "το ψωμί"], " "),
        "zh": (["小狗", "孩子", "老师"], ["看见", "喜欢", "需要"], ["房子", "大海", "面包"], ""),
    }
    rows = []
    for lang, (*places, space) in parts.items():
        for i in range(200):
            text = " ".join(space.join(draw.choice(place) for place in places) + "." for _ in range(12))
            pieces = text.split(" ") if space else list(text)
            letters = ["".join(draw.sample(word, len(word))) for word in text.split(" ")]
            kind = ("good", "letters", "words")[max(0, i - 197)]
            rows.append((len(rows), lang, {"good": text, "letters": " ".join(letters), "words": space.join(draw.sample(pieces, len(pieces)))}[kind], kind))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, kind string")
    found = classify_quality(docs, docs.select("doc_id", "kind"), F.col("kind") == "good").join(docs.select("doc_id", "kind"), "doc_id").collect()
    assert not [row for row in found if row["kind"] != "good" and row["kept"]]
    assert sum(row["kept"] for row in found if row["kind"] == "good") > 380


def test_joined_and_looked_up_grams_give_the_same_sums(spark, odd_docs):
    rows = odd_docs.select("doc_id", "lang", "text")
    pairs = spark.createDataFrame(rows.where("text is not null").select("text").mapInArrow(_count, "gram long, first long, second long, n long").groupBy("gram", "first", "second").agg(F.sum("n").alias("n")).collect())
    model, unknown = kneser_ney(pairs)
    sums = [sorted((row["doc_id"] or 0, row["words"], round(row["total"], 6)) for row in log_probabilities(rows, model, unknown, most).collect()) for most in (0, 20, 10**6)]
    assert sums[0] == sums[1] == sums[2]


def test_copies_of_queries_are_not_broadcast(spark):
    vectors = spark.range(200).selectExpr("id AS vec_id", "array(double(id), 1.0D) AS embedding")
    found = nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
