"""Mixing: targets against step-by-step sharing, and what the documents give."""

from collections import Counter, defaultdict

from deskpulse.llm.mixing import mix_documents, plan_mix

SCHEMA = "doc_id long, text string, source string, size string"


def shared_out(sizes):
    """Share 150 % of all words by weight; what exceeds a limit is shared again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, rest = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values())
    while rest > 1e-6:
        open_ones = [s for s in order if target[s] < 2 * sizes[s] - 1e-9]
        part = rest / sum(weight[s] for s in open_ones)
        for s in open_ones:
            target[s] += part * weight[s]
        rest = sum(max(0, target[s] - 2 * sizes[s]) for s in order)
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
    return target


def test_targets_are_met_and_reruns_agree(spark):
    sources = ["a", "b", "Z", "é", "", None, "\U0001f600", "￿"]
    rows = [(i, " ".join(["w"] * (i * 37 % 211)) if i % 11 else None, sources[0] if i % 3 == 0 else sources[i % 8], "x")
            for i in range(900)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = plan_mix(df).collect()
    assert sorted(map(tuple, plan_mix(df.repartition(7)).collect())) == sorted(map(tuple, got))
    source = {r[0]: r[2] for r in rows}
    sizes, taken, words = defaultdict(int), defaultdict(int), {r[0]: len((r[1] or "").split()) for r in rows}
    for r in got:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["size"] == words[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        assert r["taken"] == sum(d["words"] for d in r["draws"]) and len({d["pass"] for d in r["draws"]}) == len(r["draws"])
    target = shared_out(sizes)
    for r in got:
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert abs(r["target"] - target[source[r["doc_id"]]]) < 1e-3
    assert all(taken[s] == round(t) for s, t in target.items())


def test_shards_are_balanced_in_blocks(spark):
    df = spark.range(20_000).selectExpr("id doc_id", "'a b c' text", "concat('s', id % 3) source")
    shards = defaultdict(int)
    for r in plan_mix(df).selectExpr("inline(draws)").groupBy("shard").sum("words").collect():
        shards[r["shard"]] = r[1]
    assert len(shards) == 16 and max(shards.values()) < 1.5 * min(shards.values())


def test_odd_tables(spark):
    assert plan_mix(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(None, "a b", None, ""), (None, "a b", None, ""), (1, None, "s", ""), (1, " ", "s", "")], SCHEMA)
    got = plan_mix(same).collect()
    assert len(got) == 4 and sum(r["taken"] for r in got) == 6 and all(r["taken"] <= 4 for r in got)


def test_documents_follow_the_plan(spark):
    rows = [(i, f"t{i} " * (1 + i * 37 % 211), ["a", "a", "b", None][i % 4], "x") for i in range(900)]
    df = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_documents(df)
    assert mixed.columns == df.columns
    planned = {r["doc_id"]: len(r["draws"]) for r in plan_mix(df).collect() if r["draws"]}
    got = mixed.collect()
    assert Counter(r["doc_id"] for r in got) == planned and {tuple(r) for r in got} <= set(rows)
    order = [r["doc_id"] for r in got]
    assert order == [r["doc_id"] for r in mix_documents(df.repartition(3)).collect()] != sorted(order)
