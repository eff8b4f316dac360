"""Surrogates for personal data: every entity gets a keyed stand-in of the same kind and shape.

The stand-in of a value follows from the value and a secret key, so one person's phone number becomes
the same other number in every document and however it is written. It keeps what a reader or a model
relies on: the punctuation of a phone number, a card's issuer and valid check digit, the gender and
script of a name. Given names and surnames have stand-ins of their own, and a name once met in full is
also replaced where a part of it stands alone in the same text. So one person keeps one name.

Two values must not become one, nor one value another's original. All distinct values are therefore
compared by their stand-ins; those that collide draw again. Only these exceptions are joined back to
the documents, all others are computed in place.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging

# Common given names by script and gender; they are recognised before a surname, and stand in for each other.
GIVEN = {
    ("latin", "f"): "Anna Maria Emma Laura Sophie Julia Clara Elena Marie Sarah Alice Nora Lucia Carmen Ingrid Mary Linda Susan Karen Claire".split(),
    ("latin", "m"): "Peter Paul Thomas Martin David Daniel Lucas Felix Simon Oscar John James Robert Michael William Pierre Hans Carlos Miguel Stefan".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Юлия Дарья".split(),
    ("cyrillic", "m"): "Иван Пётр Сергей Алексей Дмитрий Андрей Николай Михаил Павел Юрий".split(),
}
# Titles say that a name follows, and mostly its gender.
TITLES = {"f": "Mrs Ms Miss Frau Mme Madame Señora Sra".split(), "m": "Mr Herr Monsieur Señor Sr".split(), "": "Dr Prof".split()}
# Words after which a full name stands, whatever the name.
CUES = ["Name:", "name:", "name is", "Dear", "Regards,", "regards,", "Sincerely,", "heiße", "Name ist", "llamo", "appelle", "зовут"]
SYLLABLES = {"latin": "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split(), "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во".split()}
# How made-up names end: given names by gender, surnames as well where the language does so.
ENDINGS = {"given": {("latin", "f"): "na", ("latin", "m"): "n", ("cyrillic", "f"): "на", ("cyrillic", "m"): "н"}, "family": {("latin", "f"): "n", ("latin", "m"): "n", ("cyrillic", "f"): "ва", ("cyrillic", "m"): "в"}}

_GENDER = {name: kind for kind, names in GIVEN.items() for name in names}
_TITLE = {title: gender for gender, titles in TITLES.items() for title in titles}
_NAME = r"[^\W\d_a-zа-яßà-öø-ÿ][\w'-]+"
# Words that say that a secret follows, after "=", ":", ":=" or "=>".
SECRETS = "password passwd pwd secret token api_key api-key apikey".split()
# A quoted secret goes up to its closing quote; any other up to the next blank, less the signs that close a sentence, a
# bracket or a string around it.
_QUOTED = r"(?:\\.|(?!(?P=quote))[^\\\n])"
_BARE = r"""(?:(?!["'][,;:)\]}>]|</)\S)"""
_SECRET = (
    rf"""(?i:{"|".join(SECRETS)})["']?\s*(?:=>?(?!=)\s*|:=?(?!:)[ \t]*)"""
    rf"""(?>(?P<quote>["'])(?={_QUOTED}*(?P=quote))|["']?)(?P<it>(?(quote){_QUOTED}{{6,}}|{_BARE}{{6,}}(?<![,;.)\]}}>"'])))"""
)
# Kind, a text that must be there for the pattern to be tried, and the pattern; the group "it" is replaced.
PATTERNS = [
    ("email", "@", re.compile(r"(?P<it>[A-Za-z0-9][\w.+%-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})")),
    ("key", "AKIA", re.compile(r"\b(?P<it>AKIA[0-9A-Z]{16})\b")),
    ("secret", "", re.compile(_SECRET)),
    ("ip", ".", re.compile(r"(?<![\d.])(?P<it>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\d)")),
    ("phone", "", re.compile(r"(?<![\w+])(?P<it>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w)")),
    ("card", "", re.compile(r"(?<![\w.-])(?P<it>\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7})(?![\w-])")),
    ("name", " ", re.compile(rf"\b(?:(?P<title>{'|'.join(_TITLE)})\.? (?P<titled>{_NAME}(?: {_NAME})?)|(?P<full>(?:{'|'.join(_GENDER)}) {_NAME})|(?:{'|'.join(map(re.escape, CUES))}) (?P<cued>{_NAME} {_NAME}))")),
]
# What stands for the signs in a secret; none of them ends a quoted value.
SIGNS = "-_+/!#$%&*.:?@^~"
_DIGIT = re.compile(r"\d")
_LONG_NUMBER = re.compile(r"\d\d")


def _name_parts(text: str, start: int, end: int, gender: str) -> list[tuple[int, int, str, str]]:
    """The given name, if there are two words, and the surname, each as an entity."""
    words = text[start:end].split(" ")
    script = "cyrillic" if "Ѐ" <= words[0][0] <= "ӿ" else "latin"
    parts = [(start + len(words[0]) + 1, end, "family", f"{script} {words[-1]}")] if len(words) > 1 else [(start, end, "family", f"{script} {words[0]}")]
    if len(words) > 1:
        gender = _GENDER.get(words[0], ("", gender or "m"))[1]
        parts.insert(0, (start, start + len(words[0]), "given", f"{script} {gender} {words[0]}"))
    return parts


def _entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) without overlaps; a value is the same however it is written."""
    found: list[tuple[int, int, str, str]] = []
    alone: dict[str, tuple[str, str]] = {}  # parts of names, which may stand elsewhere without the rest
    numbers, lower = _LONG_NUMBER.search(text), text.lower()
    secret = any(word in lower for word in SECRETS)
    for kind, sign, pattern in PATTERNS:
        if sign not in text or not numbers and kind in ("ip", "phone", "card") or not secret and kind == "secret":
            continue
        for m in pattern.finditer(text):
            if kind == "name":
                names = _name_parts(text, *next(m.span(g) for g in ("titled", "full", "cued") if m[g]), _TITLE.get(m["title"], ""))
                found += names
                alone |= {text[start:end]: (kind, value) for start, end, kind, value in names}
                continue
            start, end = m.span("it")
            value = "".join(_DIGIT.findall(m["it"])) if kind in ("phone", "card") else m["it"].lower() if kind == "email" else m["it"]
            if kind != "card" or _check_digit(value[:-1]) == value[-1]:  # other long numbers are no cards
                found.append((start, end, kind, value))
    if alone:
        for m in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(alone, key=len, reverse=True)))})(?!\w)", text):
            found.append((*m.span(), *alone[m[0]]))
    found.sort(key=lambda e: (e[0], -e[1]))
    apart, last = [], 0
    for e in found:
        if e[0] >= last:
            apart.append(e)
            last = e[1]
    return apart


def _check_digit(digits: str) -> str:
    """Last digit that makes a card number valid (the sum of digits, every second one doubled, ends in 0)."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


class _Draw:
    """Numbers that follow from the key, the kind, the value and the attempt."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self.data = hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha512).digest()
        self.left = 0

    def below(self, n: int) -> int:
        if self.left < 1 << 64:
            self.data = hashlib.sha512(self.data).digest()
            self.left = int.from_bytes(self.data)
        self.left, out = divmod(self.left, n)
        return out

    def like(self, text: str, signs: str = "") -> str:
        """Letters for letters and digits for digits; hexadecimal text stays so. Signs stay, unless there are ``signs`` to draw from."""
        small = "abcdef" if re.fullmatch(r"[0-9a-f]{8,}", text) else "abcdefghijklmnopqrstuvwxyz"
        kinds = [("0", "9", "0123456789"), ("a", "z", small), ("A", "Z", small.upper())]
        drawn = []
        for c in text:
            choice = next((s for a, b, s in kinds if a <= c <= b), small if c.isalnum() else signs)
            drawn.append(choice[self.below(len(choice))] if choice else c)
        return "".join(drawn)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The stand-in for a value as ``_entities`` gives it."""
    draw = _Draw(key, kind, value, attempt)
    longer = "a" * attempt  # so that values too short for enough stand-ins get new ones
    if kind == "email":
        name, _, host = value.partition("@")
        return f"{draw.like(name + longer)}@{draw.like(host.rpartition('.')[0])}.example"
    if kind == "key":
        return "AKIA" + "".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"[draw.below(32)] for _ in value[4:])
    if kind == "ip":
        if attempt < 4:
            return f"10.{draw.below(256)}.{draw.below(256)}.{draw.below(256)}"  # addresses for private use
        return "fd" + ":".join(f"{draw.below(1 << 16):04x}" for _ in range(8))[2:]  # the same with room for any number
    if kind == "phone":
        kept = len(value) - 9 if len(value) > 10 else 0  # the country, at least roughly
        return value[:kept] + draw.like(value[kept:])
    if kind == "card":
        body = value[0] + draw.like(value[1:-1])
        return body + _check_digit(body)
    if kind in ("given", "family"):
        script, *gender, name = value.split(" ")
        gender = gender[0] if gender else "f" if script == "cyrillic" and name.endswith("а") else "m"
        if kind == "given" and name in _GENDER:
            # The next one in an order that follows from the key: no two names become one, and none stays.
            names = sorted(GIVEN[_GENDER[name]], key=lambda n: hmac.new(key, n.encode(), hashlib.sha256).digest())
            return names[(names.index(name) + 1) % len(names)]
        made_up = "".join(SYLLABLES[script][draw.below(30)] for _ in range(3 + attempt)) + ENDINGS[kind][script, gender]
        return made_up.upper() if name.isupper() else made_up.capitalize()
    return draw.like(value + longer, SIGNS)


def _written(kind: str, stand_in: str, original: str) -> str:
    """The stand-in with the punctuation of the place where the original stood."""
    if kind not in ("phone", "card"):
        return stand_in
    digits = iter(stand_in)
    return _DIGIT.sub(lambda _: next(digits), original)


def replace_entities(text: str, key: bytes, again: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with stand-ins, and how many (a full name counts once); ``again`` has the attempt for values that collided."""
    out, last = [], 0
    found = _entities(text)
    surnames = sum(a[2] == "given" and b[2] == "family" and b[0] == a[1] + 1 for a, b in zip(found, found[1:]))
    for start, end, kind, value in found:
        out += [text[last:start], _written(kind, surrogate(key, kind, value, again.get((kind, value), 0)), text[start:end])]
        last = end
    return "".join([*out, text[last:]]), len(found) - surnames


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {(name.as_py(), kind, value) for name, text in zip(batch.column("doc_id"), batch.column("text"), strict=True) for *_, kind, value in _entities(text.as_py() or "")}
        columns = list(zip(*rows, strict=True)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)], ["doc_id", "kind", "value"])


def _collisions(values: DataFrame, key: bytes, staging: Staging) -> DataFrame:
    """(kind, value, attempt) of values whose first stand-in is taken."""
    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *row) for row in zip(kind, value, attempt)], dtype=object)

    at, taken_at = staging.save(values.withColumn("attempt", F.lit(0)).withColumn("stand_in", draw("kind", "value", "attempt"))), None
    while True:
        # The first value keeps a stand-in, unless that is an original itself.
        turn = F.row_number().over(Window.partitionBy("kind", "stand_in").orderBy("attempt", "value"))
        originals = values.select("kind", F.col("value").alias("stand_in"), F.lit(True).alias("real"))
        judged = at.withColumn("turn", turn).join(originals, ["kind", "stand_in"], "left")
        taken = F.col("real").isNotNull() | (F.col("turn") > 1)
        taken_at = staging.save(judged.select("kind", "value", F.when(taken, F.col("attempt") + 1).otherwise(F.col("attempt")).alias("attempt"), "stand_in", taken.alias("taken")))
        if taken_at.where("taken").isEmpty():
            return at.where("attempt > 0").select("kind", "value", "attempt")
        fresh = F.when(F.col("taken"), draw("kind", "value", "attempt")).otherwise(F.col("stand_in"))
        at = staging.save(taken_at.select("kind", "value", "attempt", fresh.alias("stand_in")))


def _replaced(key: bytes, marks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, again in zip(batch.column("text"), batch.column(marks), strict=True):
                attempts = {(a["kind"], a["value"]): a["attempt"] for a in again.as_py() or []}
                text, n = (None, 0) if text.as_py() is None else replace_entities(text.as_py(), key, attempts)
                texts.append(text)
                counts.append(n)
            names = [c for c in batch.schema.names if c != marks]
            new = {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays([*(new.get(c, batch.column(c)) for c in names), pa.array(counts, pa.int64())], [*names, "n_entities"])

    return run


def pseudonymise(spark: SparkSession, docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``docs`` (doc_id, text and any others) with stand-ins in text, and n_entities, the number replaced.

    Without a key a new one is drawn, so that nobody can repeat the mapping. A null text stays null. All
    other columns come back as they are, but for an earlier n_entities.
    """
    key, staging = key or secrets.token_bytes(32), Staging(spark, "surrogates")
    docs = docs.drop("n_entities").withColumn("text", F.col("text").cast("string"))
    marks = max(docs.columns, key=len) + "_again"  # longer than any column, so it is none of them
    seen = staging.save(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_listed, "doc_id long, kind string, value string"))
    again = _collisions(seen.select("kind", "value").distinct(), key, staging)
    by_doc = staging.save(seen.join(again, ["kind", "value"]).groupBy(F.col("doc_id").alias(f"{marks}_id")).agg(F.collect_set(F.struct("kind", "value", "attempt")).alias(marks)))
    joined = docs.join(by_doc, docs["doc_id"].eqNullSafe(by_doc[f"{marks}_id"]), "left").drop(f"{marks}_id")
    return joined.mapInArrow(_replaced(key, marks), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_entities long")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with stand-ins for personal data and secrets."""
    return pseudonymise(spark, spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
