"""Replace personal data in texts by made-up data of the same kind.

Detected are e-mail addresses, IP addresses, card numbers with a correct check
digit, phone numbers and names that begin with a known given name.  Dates, years
and plain ids stay.  An entity's surrogate
follows from a secret key, so the same entity gets the same surrogate everywhere
and texts that speak of one person still do.

* Given names become other names of the same gender and script, by a keyed cycle
  through the list, which never maps two names to one or a name to itself.
* Everything else keeps its format: digits become digits, vowels and consonants
  of each script become such letters in the same case, IP addresses stay valid
  and numbers keep a correct check digit.

Since such surrogates could meet, all entities of the table are checked: where
two have the same surrogate, or one equals another entity, the later ones try
again until all are distinct.  After a few tries surrogates grow, so that there
are enough however many entities share a short format.
"""

from __future__ import annotations

import hashlib
import hmac
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.broadcast import bounded_broadcast
from deskpulse.functions.materialize import materialize
from deskpulse.llm.given_names import GIVEN_NAMES

#: Lists of given names; surrogates come from the same list.
Names = tuple[tuple[str, ...], ...]
#: Letters that replace each other: vowels and consonants of Latin and Cyrillic script.
LETTERS = ("aeiou", "bcdfghjklmnprstvwz", "аеиоу", "бвгдзклмнпрст")
#: Surrogates keep the entity's length in so many tries; each further try makes them one letter or digit longer.
SAME_LENGTH_TRIES = 3


#: International numbers, those with an area code in brackets or a leading 0, and 555-013-7713.  Dates have such forms too.
_PHONE = r"""(?:\+1[ ]?)?\(\d{3}\)[ ]?\d{3}-\d{4}|(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?|\(\+?\d{2,5}\)[ .-]?|(?!\d\d?[./-]\d\d?[./-]\d)00?[1-9])\d+(?:[ ./-]?\d{2,})*
    |\d{3}(?:-\d{3}-|\.\d{3}\.|[ ]\d{3}[ ])\d{4}"""
#: Digits of a phone number.
PHONE_DIGITS = range(8, 16)


def _any_of(words: Iterable[str]) -> str:
    """A pattern for any of the words that tries common beginnings once, so that long lists stay fast."""
    rests = defaultdict(set)
    for word in words:
        rests[word[:1]].add(word[1:])
    ends = bool(rests.pop("", None))
    return "(?:" + "|".join(re.escape(c) + _any_of(rest) for c, rest in sorted(rests.items())) + ")" + "?" * ends if rests else ""


@lru_cache(maxsize=8)
def _patterns(given_names: Names) -> tuple[re.Pattern, re.Pattern]:
    """What finds entities, and what tells quickly that a text may have some."""
    names = _any_of(name for names in given_names for name in names)
    return re.compile(rf"""(?P<email>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)
    |(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))
    |(?P<number>(?<![\w-])[2-6](?:\d{{3}}[ -](?:\d{{4}}[ -]){{2}}\d{{4}}|\d{{3}}[ -]\d{{6}}[ -]\d{{5}}|\d{{12,18}})(?![\w-]))
    |(?P<phone>(?<![\w+])(?<!\d[.,-])(?:{_PHONE})(?!\w))
    |\b(?P<given>{names})\b(?:[ ](?!{names}\b)(?P<family>[^\W\d_a-zа-я][^\W\d_]+))?""", re.VERBOSE), re.compile(rf"@|\d.?\d|\b{names}\b")


@lru_cache(maxsize=8)
def _other_names(key: bytes, given_names: Names) -> dict[str, str]:
    """The surrogate of each given name."""
    others = {}
    for names in given_names:
        cycle = sorted(names)
        _stream(key, "given", names[0], 0).shuffle(cycle)
        others |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    return others


def _plausible(kind: str, value: str) -> bool:
    """Whether a number is long enough for a phone, or has a card's check digit."""
    digits = "".join(filter(str.isdigit, value)) if kind in ("phone", "number") else ""
    return (kind != "phone" or len(digits) in PHONE_DIGITS) and (kind != "number" or _check_digit(digits[:-1]) == digits[-1])


def entities(text: str | None, given_names: Names = GIVEN_NAMES) -> list[tuple[int, int, str, str]]:
    """``start, end, kind, entity`` of all personal data, in order.  A family name found once is found everywhere."""
    entity, hint = _patterns(given_names)
    if not text or not hint.search(text):
        return []
    found, families = [], set()
    for match in entity.finditer(text):
        for kind, value in match.groupdict().items():
            if value and _plausible(kind, value):
                found.append((*match.span(kind), kind, value))
                families |= {value} if kind == "family" else set()
    if families:
        taken = {start for start, *_ in found}
        again = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(families))) + r")\b")
        inside = [(s, e) for s, e, kind, _ in found if kind == "email"]
        found += [(*m.span(), "family", m[0]) for m in again.finditer(text)
                  if m.start() not in taken and not any(s <= m.start() < e for s, e in inside)]
        found.sort()
    return found


def _stream(key: bytes, kind: str, entity: str, attempt: int) -> random.Random:
    return random.Random(hmac.new(key, f"{kind}\0{attempt}\0{entity}".encode(), hashlib.sha256).digest())


def _like(text: str, choose: random.Random, more: int = 0) -> str:
    """Other digits and letters in the same places, of the same kind, script and case, and so many ``more`` at the end."""
    out = []
    for c in text:
        if c.isdigit():
            out.append(str(choose.randrange(10)))
        elif c.isalpha():
            known = next((letters for letters in LETTERS if c.lower() in letters), LETTERS[3] if "Ѐ" <= c <= "ӿ" else LETTERS[choose.randrange(2)])
            new = choose.choice(known)
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    if more:
        further = "0123456789"
        if any(map(str.isalpha, text)):
            further = "".join(LETTERS[2:] if any("Ѐ" <= c <= "ӿ" for c in text) else LETTERS[:2])
        out += choose.choices(further.upper() if text.isupper() else further, k=more)
    return "".join(out)


def _check_digit(digits: str) -> str:
    """The digit that makes the sum of a card-like number a multiple of ten."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0, given_names: Names = GIVEN_NAMES) -> str:
    """The made-up replacement of an entity."""
    if kind == "given":
        return _other_names(key, given_names)[entity]
    choose = _stream(key, kind, entity, attempt)
    more = max(0, attempt + 1 - SAME_LENGTH_TRIES)
    if kind == "ip":
        if more:  # IPv4 is crowded; IPv6 has a range for made-up addresses
            return "2001:db8:" + ":".join(f"{choose.randrange(1, 1 << 16):x}" for _ in range(6))
        return ".".join(str(choose.randrange(1, 255)) for _ in range(4))
    if kind == "email":
        name, _, host = entity.partition("@")
        return f"{_like(name, choose, more)}@{_like(host.rpartition('.')[0], choose)}.example"
    if kind == "phone" and entity.startswith("+"):
        country, gap, rest = re.fullmatch(r"(\+\d+)(\D?)(.*)", entity, re.DOTALL).groups()
        return country + gap + _like(rest, choose, more) if rest else _like(entity, choose, more)
    if kind == "phone":
        start = re.match(r"\D*0*", entity)[0]
        return start + _like(entity[len(start):], choose, more)
    new = _like(entity, choose, more)
    if kind == "number":
        new = entity[0] + new[1:-1]
        new += _check_digit(re.sub(r"\D", "", new))
    return new


def _retries(found: DataFrame, key: bytes) -> DataFrame:
    """``kind, entity, attempt`` of the entities whose first surrogate was not free."""
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            new = pa.array([surrogate(key, kind, entity, attempt) for kind, entity, attempt in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, new], [*batch.schema.names, "surrogate"])

    tried = found.where("kind <> 'given'").select("kind", "entity", F.lit(0).alias("attempt"))
    while True:
        proposed = materialize(tried.mapInArrow(propose, "kind string, entity string, attempt int, surrogate string"), "surrogates")
        claims = proposed.select(F.col("surrogate").alias("value"), F.struct("attempt", "entity", "kind").alias("claim")).union(
            proposed.select("entity", F.lit(None)))
        disputed = (claims.groupBy("value").agg(F.min("claim").alias("first"), F.count("claim").alias("claims"), F.count(F.lit(1)).alias("rows"))
                    .where("claims > 0 and rows > 1").select(F.col("value").alias("surrogate"), F.expr("if(rows = claims, first, null)").alias("first")))
        if disputed.isEmpty():
            return proposed.where("attempt > 0").drop("surrogate")
        moved = F.col("surrogate_known") & ~F.coalesce(F.struct("attempt", "entity", "kind") == F.col("first"), F.lit(False))
        tried = (proposed.join(disputed.withColumn("surrogate_known", F.lit(True)), "surrogate", "left")
                 .select("kind", "entity", (F.col("attempt") + F.coalesce(moved, F.lit(False)).cast("int")).alias("attempt")))


def replace_personal_data(docs: DataFrame, key: bytes, text_column: str = "text", count_column: str = "n_replaced",
                          given_names: Iterable[Iterable[str]] = GIVEN_NAMES) -> DataFrame:
    """``docs`` with personal data in the text replaced, and the number of replacements.

    NULL stays NULL and has 0 replacements.  All rows and other columns stay as
    they are, except that ``count_column`` is replaced if it exists.  People are
    found by ``given_names``: lists of at least two names that replace each other.
    """
    given_names = tuple(tuple(dict.fromkeys(names)) for names in given_names)
    listed = [name for names in given_names for name in names]
    if not all(listed) or len(set(listed)) < len(listed) or any(len(names) < 2 for names in given_names):
        raise ValueError("each list needs two given names or more, and a name can be in one list only")
    docs = docs.drop(count_column)
    names, place = docs.columns, docs.columns.index(text_column)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(number, kind, entity) for number, text in zip(*(c.to_pylist() for c in batch.columns))
                    for kind, entity in {(k, e) for *_, k, e in entities(text, given_names)}]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((),) * 3, (pa.int64(), pa.string(), pa.string()))],
                                             ["text_hash", "kind", "entity"])

    hashed = F.xxhash64(F.col(text_column))
    found = materialize(docs.select(hashed, text_column).mapInArrow(detect, "text_hash long, kind string, entity string").distinct(), "entities")
    retries = materialize(_retries(found.select("kind", "entity").distinct(), key), "retries")
    by_text = (found.join(bounded_broadcast(retries), ["kind", "entity"]).groupBy("text_hash")
               .agg(F.collect_set(F.struct("kind", "entity", "attempt")).alias("__retries")).withColumnRenamed("text_hash", "__text_hash"))
    joined = docs.withColumn("__text_hash", hashed).join(bounded_broadcast(by_text), "__text_hash", "left").select(*docs.columns, "__retries")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, again in zip(batch.column(place).to_pylist(), batch.column(len(names)).to_pylist()):
                attempts = {(r["kind"], r["entity"]): r["attempt"] for r in again or ()}
                parts, at, spans = [], 0, entities(text, given_names)
                for start, end, kind, entity in spans:
                    parts += text[at:start], surrogate(key, kind, entity, attempts.get((kind, entity), 0), given_names)
                    at = end
                texts.append(text if text is None else "".join([*parts, text[at:]]))
                counts.append(len(spans))
            columns = batch.columns[:len(names)]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*names, count_column])

    kinds = [f"`{f.name.replace('`', '``')}` {'string' if f.name == text_column else f.dataType.simpleString()}" for f in docs.schema]
    return joined.mapInArrow(replace, ", ".join([*kinds, f"`{count_column}` bigint"]))
