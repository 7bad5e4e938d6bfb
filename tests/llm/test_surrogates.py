"""Surrogates of personal data.  All names, addresses and numbers are made up for the test."""

import ipaddress
import re

from pyspark.sql import functions as F

from deskpulse.llm import surrogates
from deskpulse.llm.surrogates import GIVEN_NAMES, entities, replace_personal_data, surrogate

KEY = b"key for the test"
TEXT = ("Anna Müller (anna.mueller7@mail.example.com, +1 (017) 555-7713) wrote from 129.38.82.176. Müller paid with 4539 1488 0343 6467. "
        "Мария Петрова and Hans Weber met Anna.")


def test_kinds_and_formats():
    found = [(kind, entity) for *_, kind, entity in entities(TEXT)]
    assert [k for k, _ in found] == ["given", "family", "email", "phone", "ip", "family", "number", "given", "family", "given", "family", "given"]
    new = {pair: surrogate(KEY, *pair) for pair in found}
    assert all(new[pair] != pair[1] for pair in found)
    for names in GIVEN_NAMES:
        assert {surrogate(KEY, "given", n) for n in names} == set(names)
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new["phone", "+1 (017) 555-7713"])
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", new["number", "4539 1488 0343 6467"])
    assert re.fullmatch("[А-Я][а-я]{6}", new["family", "Петрова"])
    assert surrogates._check_digit("453914880343646") == "7"


def test_texts_keep_coreference_and_nothing_private(spark):
    rows = [(1, TEXT, 5), (2, "ask Hans Weber", 6), (3, None, None), (None, "", None), (None, "x" * 1_000_000 + " 10.0.0.1", 1)]
    got = {(r["doc_id"], r["n_replaced"]): r["text"] for r in replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string, n_replaced long"), KEY).collect()}
    assert set(got) == {(1, 12), (2, 2), (3, 0), (None, 0), (None, 1)}
    first, second = got[1, 12], got[2, 2]
    assert not any(e in first for e in ("Müller", "mueller", "555-7713", "129.38.82.176", "0343", "Петрова", "Weber"))
    assert second.removeprefix("ask ") in first and first.count(surrogate(KEY, "family", "Müller")) == 2
    assert replace_personal_data(spark.createDataFrame([], "text string"), KEY).count() == 0


def test_surrogates_stay_distinct(spark):
    docs = spark.range(100).select(F.format_string("10000%03d", "id").alias("n")).select(F.concat(F.lit("call 0"), "n").alias("text"))
    crowded = docs.unionAll(spark.range(250).select(F.format_string("Anna B%s", F.char(F.col("id") % 26 + 97)).alias("text")))
    got = replace_personal_data(crowded, KEY).collect()
    before = crowded.distinct().count()
    assert len(got) == 350 and len({r["text"] for r in got}) == before


def test_more_names_than_surrogates_of_their_length(spark):
    names = [a + b for a in "BCDFGHJKLMNPRSTVWZ" for b in "aeiou"]
    got = replace_personal_data(spark.createDataFrame([(f"Anna {n}",) for n in names], "text string"), KEY).collect()
    families = {r["text"].split()[1] for r in got}
    assert len(families) == len(names) and families.isdisjoint(names)


def test_late_tries_grow_in_kind():
    late = {kind: surrogate(KEY, kind, entity, 6) for kind, entity in (
        ("family", "Ли"), ("phone", "+1 555 013 77"), ("number", "4539 1488 0343 6467"), ("email", "--@a.example"), ("ip", "10.0.0.1"))}
    assert re.fullmatch("[А-Я][а-я]{5}", late["family"])
    assert re.fullmatch(r"\+1 \d{3} \d{3} \d{6}", late["phone"])
    digits = late["number"].replace(" ", "")
    assert len(digits) == 20 and surrogates._check_digit(digits[:-1]) == digits[-1]
    assert re.fullmatch(r"--\d{4}@[aeiou]\.example", late["email"])
    assert ipaddress.ip_address(late["ip"]).version == 6


def test_common_and_own_given_names(spark):
    for text in ("Jennifer Smith", "Ahmed Hassoun", "Wei Zhang", "Екатерина Белова"):
        assert [kind for *_, kind, _ in entities(text)] == ["given", "family"]
    assert [kind for *_, kind, _ in entities("Anna Maria Weber")] == ["given", "given", "family"]
    got = replace_personal_data(spark.createDataFrame([("Zaphod met Anna",)], "text string"), KEY, given_names=[["Zaphod", "Arthur"]]).first()
    assert tuple(got) == ("Arthur met Anna", 1)


def test_ordinary_numbers_stay(spark):
    text = ("On 2024-01-15, 12.05.2024 and 01.02.2024 at 08:15, in 2019 2020 2021 and 1914-1918, ticket 123456789 of 1700000000 "
            "(ISBN 978-3-16-148410-0, order 4539148803436468) cost 12 345 678 901 or 0.12345678; see 01-02-2024.")
    assert entities(text) == []
    for phone in ("030 1234567", "(030) 123 45 67", "555-013-7713", "+49 30 1234567", "0049 30 1234567", "+1 (017) 555-7713"):
        assert [(k, e) for *_, k, e in entities(f"Call, {phone}.")] == [("phone", phone)]
    assert [k for *_, k, _ in entities("+1 (017) 555-7713 129.38.82.176")] == ["phone", "ip"]
    df = spark.createDataFrame([(text, 5)], "text string, text_hash long")
    assert tuple(replace_personal_data(df, KEY).first()) == (text, 5, 0)


def test_numbers_keep_their_kind_wherever_they_stand(spark, data_root):
    for entity, kind in (("129.38.82.176", "ip"), ("4539148803436467", "number")):
        for text in (entity, f"at.  {entity}", f"({entity})", f"a, {entity} 86"):
            assert [(k, e) for *_, k, e in entities(text)] == [(kind, entity)]
    for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect():
        for *_, kind, entity in entities(r["text"]):
            if kind in ("ip", "number", "phone"):
                new = surrogate(KEY, kind, entity)
                assert [(k, e) for *_, k, e in entities(f"at {new}")] == [(kind, new)]
