"""The toxicity chain: accuracy on texts it hasn't seen, and odd tables.  All texts are made up for the test."""

import random

from deskpulse.llm.toxicity import score_texts, train_chain

DOCS = "doc_id long, text string, p_toxic string"


def made_up(n, seed):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("table", "river", "green", "stone", "cloud") for b in ("s", "ing", "ed", "like", "less")]
    bad = ["idiot", "trash", "moron", "worthless", "grumbletoad"]
    docs, labels = [], []
    for i in range(n):
        toxic = i % 5 == 0
        text = rng.choices(words, k=rng.randrange(5, 400))
        for _ in range(1 + len(text) // 50 if toxic else 0):
            text[rng.randrange(len(text))] = rng.choice(bad)
        docs.append((i, " ".join(text), ""))
        labels.append((i, int(toxic)))
    return docs, labels


def test_unseen_texts(spark):
    docs, labels = made_up(1500, 2)
    df = spark.createDataFrame(docs, DOCS)
    model = train_chain(df, spark.createDataFrame(labels[:1000], "doc_id long, toxic int"))
    assert model.categories == ("insult", "contempt", "toxic")
    got = {r["doc_id"]: r for r in score_texts(df, model).collect()}
    wrong = [i for i, toxic in labels[1000:] if got[i]["is_toxic"] != bool(toxic)]
    assert len(wrong) <= 10
    assert all(0 <= got[i][f"p_{c}"] <= 1 for i, _ in labels for c in model.categories)


def test_odd_tables(spark):
    docs, labels = made_up(200, 3)
    odd = [(None, None, None), (-1, "", None), (-2, "idiot " * 200_000, None), (-2, "idiot " * 200_000, None)]
    df = spark.createDataFrame(docs + odd, DOCS)
    model = train_chain(df, spark.createDataFrame([*labels, (None, 1), (-1, None), (3, 0)], "doc_id long, toxic int"))
    got = {r["doc_id"]: r["is_toxic"] for r in score_texts(df, model).collect()}
    assert got[-2] and not got[-1] and not got[None]
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert train_chain(df, no_labels) is None
    assert score_texts(df, None).where("is_toxic").count() == 0
    assert score_texts(spark.createDataFrame([], DOCS), model).count() == 0
