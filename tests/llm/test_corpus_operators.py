"""Corpus operators against brute-force versions, exact round trips and held-out rows, on small tables made here."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tidemark.llm import decontamination, fixity, languages, licenses, near_copies, packing, quality, repeats, surrogates, token_files
from tidemark.llm.tokens import encoder, tokenizer_path
from tidemark.llm.words import slices

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, component_id long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages, repeats and odd texts."""
    rng = random.Random(5)
    syllables = "ta ro mi ne su ka lo ve di pa Éa ña".split()
    prose = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))
    texts: list[str | None] = [prose(rng.randint(5, 200)) for _ in range(40)]
    shared = prose(60)
    texts += [prose(30) + "\n" + shared + "\n" + prose(30) for _ in range(8)]
    for base in texts[:6]:
        words = base.split(" ")
        texts += [base, base.upper(), " ".join(words[:-1] + ["xx"]), " ".join(words[: len(words) // 2])]
    return [*texts, shared * 40, (shared + "\n") * 5, None, "", "   \n\t ", "a b", "A  B", "#$ % 123", "line\nline\n\nline", "a" * 300]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"host{i % 3}", 1, 2) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(docs):
    """Repeated rows and a row without any value."""
    return docs.union(docs.limit(5)).union(docs.limit(1).select(*(F.lit(None).cast(t).alias(c) for c, t in docs.dtypes)))


def texts_of(df) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_measures_equal_plain_counts(spark, docs):
    for row in quality.judge_documents(spark, docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in quality.SYMBOLS), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[m] for m in quality.MEASURES) == expected
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_hosts_that_mostly_fail_lose_their_other_documents(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(i, bad if i % 3 == 0 and i < 100 or i % 10 and i >= 100 else good, "even" if i < 100 else "poor") for i in range(200)]
    rows += [(1000 + i, good, "fine") for i in range(300)] + [(2000, good, "new"), (2001, good, None)]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not kept[100] and kept[1] and kept[1000] and kept[2000] and kept[2001] and not kept[3]


@pytest.mark.parametrize("block", [near_copies.BLOCK_SETS, 2])
def test_near_copies_equal_all_pairs(spark, docs, block, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SETS", block)
    texts, sets = texts_of(docs), {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[j : j + 5]) for j in range(len(words) - 4)} or ({tuple(words)} if words else set())
    top = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if top[a] != top[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
                    changed = True
    got = {tuple(r) for r in near_copies.near_copy_components(spark, docs).collect()}
    assert got == {(i, len(s), top[i]) for i, s in sets.items()}


def test_large_groups_meet_block_by_block(spark, monkeypatch):
    """A chain of texts, each similar to the next only, and copies of one text with a changed word."""
    monkeypatch.setattr(near_copies, "BLOCK_SETS", 8)
    chain = [" ".join(f"c{j}" for j in range(8 * i, 8 * i + 100)) for i in range(30)]
    copies = [" ".join(f"c{j}" if j != i else f"x{i}" for j in range(100)) for i in range(100)]
    apart = [" ".join(f"c{j}" for j in range(40 + i, 100 + i)) + " " + " ".join(f"z{i}-{j}" for j in range(60)) for i in range(20)]
    rows = list(enumerate(chain + copies + apart))
    got = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_components(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == 0 for i in range(130)) and all(got[i] == i for i in range(130, 150))


def test_tree_links_connect_what_pairs_connect():
    rng = np.random.default_rng(3)
    base = np.arange(60)
    sets = [np.unique(np.concatenate((rng.permutation(base)[: 60 - n], 100 + rng.integers(0, 500, n)))) for n in rng.integers(0, 14, 150)]
    links = near_copies.link_sets(sets, list(range(0, 150)), list(range(0, 150)))
    assert len(links) < len(sets)

    def grouped(pairs):
        top = list(range(len(sets)))
        find = lambda i: i if top[i] == i else find(top[i])
        for a, b in pairs:
            top[max(find(a), find(b))] = min(find(a), find(b))
        return [find(i) for i in range(len(sets))]

    alike = [(a, b) for a in range(150) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert grouped(links) == grouped(alike)


@pytest.mark.parametrize("common", [repeats.COMMON_ROWS, 2])
def test_repeats_equal_a_plain_scan(spark, docs, common, monkeypatch):
    """Also where most anchors count as common and their strings are dealt out one by one."""
    monkeypatch.setattr(repeats, "COMMON_ROWS", common)
    seen, expected = set(), {}
    for i, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        expected[i] = (i, len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
    assert {r["doc_id"]: tuple(r)[:5] for r in repeats.remove_repeats(spark, docs).collect()} == expected


@pytest.mark.parametrize("common", [repeats.COMMON_ROWS, 1])
def test_repeated_rows_and_ids_keep_one_copy(spark, common, monkeypatch):
    """A repeated row is one document; different texts under one id, or without any, are documents of their own."""
    monkeypatch.setattr(repeats, "COMMON_ROWS", common)
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared, a, b, c, d = prose(150), prose(400), prose(130), prose(300), prose(200)
    last = (1 << 63) - 1
    rows = [(1, a), (1, a), (2, b + shared), (2, c), (None, d), (None, d), (None, shared + c), (None, a), (None, b), (last, d + b), (3, c)]
    kept: dict[tuple[int | None, int], list[str]] = {}
    for r in repeats.remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect():
        kept.setdefault((r["doc_id"], r["n_bytes"]), []).append(bytes(r["kept"]).decode())
    assert kept == {(1, 400): [a, a], (2, 280): [b + shared], (2, 300): [c], (3, 300): [""], (last, 330): [d], (None, 200): ["", ""], (None, 450): [""], (None, 400): [""], (None, 130): [""]}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_equal_the_tokenizer(name):
    plain = Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(1)
    odd = ["".join(rng.choices("ab1'.s \n\té́Σ\xa0\x1f日\0", k=12)) for _ in range(3000)]
    for text in [*(t or "" for t in made_up_texts()), "<|endoftext|> it's", "a <|endoftext|> b<|startoftext|>", "<|ENDOFTEXT|>", *odd]:
        assert encoder(tokenizer_path(name)).encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), ascii(text)


def test_codes_give_any_token():
    ids = np.random.default_rng(2).choice([0, 7, 255, 256, 70_000, 2**32 - 1], 3000).astype(np.uint32)
    codes = token_files.Codes(token_files.encode_ids(ids))
    assert len(codes) == 3000 and all(codes[i] == ids[i] for i in range(0, 3000, 37))
    assert (codes.read(511, 1700) == ids[511:1700]).all() and not len(codes.read(5, 5))


def test_token_file_round_trip(spark, docs):
    path, at, expected = tokenizer_path("byte_bpe_50k.json"), 0, []
    for i, text in sorted(texts_of(docs).items()):
        ids = encoder(path).encode(text) + bytes(4)
        expected.append((i, at, len(ids) // 4, zlib.crc32(ids)))
        at += len(ids) // 4
    assert sorted(map(tuple, token_files.read_documents(token_files.token_segments(docs, path)).collect())) == expected


def test_packing_is_tight_and_gapless(spark, docs):
    rows = packing.pack_documents(spark, docs, tokenizer_path("word_bpe_49k.json"), capacity=256).collect()
    places: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    first_fit: list[int] = []
    for length in sorted((r["length"] for r in rows), reverse=True):
        at = next((i for i, used in enumerate(first_fit) if used + length <= 256), len(first_fit))
        first_fit[at : at + 1] = [(first_fit[at] if at < len(first_fit) else 0) + length]
    assert len(places) <= len(first_fit)
    assert {r["doc_id"] for r in rows} == set(texts_of(docs))


def test_fullest_combination_equals_trying_all():
    counts = {7: 2, 11: 3, 20: 1}
    best = lambda room: max(s for a in range(3) for b in range(4) for c in range(2) if (s := 7 * a + 11 * b + 20 * c) <= room)
    for room in range(80):
        taken = packing.fullest(counts, room)
        assert sum(k * v for k, v in taken.items()) == best(room) and all(counts[k] >= v for k, v in taken.items())


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(4)
    parts = {"aa": "the and ing tion er".split(), "bb": "der sch ung ein ich".split(), "cc": "que eau ent les oir".split()}
    prose = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(n))
    train = spark.createDataFrame([(i, prose(lang, 60), lang) for i, lang in enumerate([*parts] * 20)] + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string")
    model = languages.learn_languages(train)
    asked = [(i, prose(lang, 40), lang) for i, lang in enumerate([*parts] * 10)] + [(100, prose("aa", 60) + " " + prose("bb", 40), "mixed"), (101, None, "und"), (102, "12 — … !", "und")]
    got = {r["doc_id"]: r for r in languages.identify_languages(spark.createDataFrame(asked, train.schema), model).collect()}
    assert all(got[i]["lang_pred"] == lang and got[i]["score"] > 0.95 for i, _, lang in asked[:30])
    assert got[100]["lang_pred"] == "aa" and abs(got[100]["mixture"]["bb"] - 0.4) < 0.1
    assert got[101]["lang_pred"] == got[102]["lang_pred"] == "und" and got[101]["score"] == 0


def test_edited_benchmark_items_are_found():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(8, 50)))) for i in range(30)]
    search, found = decontamination.Benchmark(items), 0
    for i, text in items:
        edited = text.split()
        for _ in range(decontamination.allowed_edits(len(edited)) // 2):
            edited[rng.randrange(len(edited))] = "changed"
        text = " ".join([*rng.choices(words, k=80), *edited, *rng.choices(words, k=80)])
        found += any(hit[1] == i for texts in slices(pa.array([text])) for hit in search.passages(texts))
    assert found == 30
    assert not [h for texts in slices(pa.array([" ".join(rng.choices(words, k=5000))])) for h in search.passages(texts)]


def word_distance(item: list[str], text: list[str]) -> int:
    """Least edits that turn ``item`` into some run of words of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        before, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(before[j - 1] + (word != other), before[j] + 1, row[-1] + 1))
    return min(row)


def test_items_with_all_allowed_edits_are_found():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(15, 59)))) for i in range(150)]
    search, found, there = decontamination.Benchmark(items), 0, 0
    for i, text in items:
        edited = text.split()
        for _ in range(decontamination.allowed_edits(len(edited))):
            at = rng.randrange(len(edited))
            edited[at : at + 1] = rng.choice([["changed"], [], [edited[at], "added"]])
        edited = [*rng.choices(words, k=40), *edited, *rng.choices(words, k=40)]
        hits = {hit[1]: hit[4] for texts in slices(pa.array([" ".join(edited)])) for hit in search.passages(texts)}
        distance = word_distance(text.split(), edited)
        there += distance <= decontamination.allowed_edits(len(text.split()))
        found += i in hits
        assert all(n >= word_distance(items[k][1].split(), edited) for k, n in hits.items())
    assert there == 150 and found >= 0.97 * there


@pytest.mark.parametrize("block", [1 << 24, 20])
def test_short_items_and_scripts_without_blanks(spark, monkeypatch, block):
    """All texts are made up. Small blocks search the items in several rounds."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    items = spark.createDataFrame([(1, "red green blue"), (2, "何時に起きますか"), (3, "yes"), (4, None), (5, "four words stand here"), (6, "สวัสดีตอนเช้า")], "item_id long, text string")
    texts = ["is it RED, green; blue?", "red green and blue", "「何時に起きますか」と聞いた", "何時に寝ますか", "yes", None, "so four words stand here.", "เขาพูดว่าสวัสดีตอนเช้าครับ", "x" * 1_200_000 + " red green blue"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    rows = decontamination.find_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 1), (2, 2), (6, 5), (7, 6), (8, 1)}
    assert {texts[r.doc_id].encode()[r.start_byte : r.end_byte].decode() for r in rows if r.doc_id in (2, 7)} == {"何時に起きますか", "สวัสดีตอนเช้า"}


def test_license_notices_are_found_at_their_places(spark):
    texts = [f"some words before {n.upper()}. and after it" for n in licenses.NOTICES.values()] + ["no notice at all, the MIT gave it", "", None]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, name in enumerate(licenses.NOTICES):
        hit = next(r for r in rows if r["doc_id"] == i and r["license"] == name)
        assert texts[i].encode()[hit["start_byte"] : hit["end_byte"]].decode() == licenses.NOTICES[name].upper()
    assert max(r["doc_id"] for r in rows) < len(licenses.NOTICES)


def test_licenses_are_told_apart_by_text_header_and_wording(spark):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    asked = [
        ("MIT", "Licensed under the MIT License"),
        ("MIT", "This tool is available under the terms of the MIT license."),
        ("GPL-2.0", header.format("General", 2)),
        ("GPL-3.0", header.format("General", 3)),
        ("LGPL-3.0", header.format("Lesser General", 3)),
        ("AGPL-3.0", header.format("Affero General", 3)),
        ("GPL-2.0", "You may use it under the GPLv2."),
        ("CC-BY-SA-4.0", licenses.NOTICES["CC-BY-SA-4.0"]),
    ]
    asked += [(name, "Copyright the authors of this program\n" + text) for name, text in licenses.known_notices() if len(text) > 500]
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense", "GPL-3.0"} <= {name for name, _ in asked[8:]}
    rows = licenses.scan_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(asked)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in rows) == [(i, name) for i, (name, _) in enumerate(asked)]


def test_surrogates_keep_identity_and_shape(spark):
    # Every person, number and secret here is made up for the test.
    texts = ["Call Mrs Anna Schmidt, +1 (988) 555-2485.", "+1 988 555 2485 or ann@mail.example.com; 4111 1111 1111 1111", "password=b7db7aa4a5fcc78305", "Version 2.0 of 1999, chapter 12", None]
    rows = surrogates.pseudonymise(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"key").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    assert [r["n_entities"] for r in rows] == [2, 3, 1, 0, 0] and new[3:] == texts[3:]
    assert not any(x in " ".join(new[:3]) for x in ("Schmidt", "555-2485", "ann@", "4111 1111 1111 1111", "b7db7aa4a5fcc78305"))
    digits = lambda t: re.sub(r"\D", "", t)
    assert digits(new[0]) == digits(new[1].split(" or ")[0]) and re.fullmatch(r"Call Mrs \w+ \w+, \+1 \(\d{3}\) \d{3}-\d{4}\.", new[0])
    assert new[0].split()[2] in surrogates.GIVEN["latin", "f"]


def test_a_person_keeps_one_name(spark):
    # Every person and number here is made up for the test.
    texts = [
        "Mrs Anna Schmidt called. Later Mrs Schmidt left, and Schmidt slept. Anna woke; Schmidtstadt is a town.",
        "Dr Schmidt wrote. My name is Priya Gupta. Gupta, not GUPTA.",
        "ISBN 978-3-16-148410-0, order 1234567890123, parcel 4111 1111 1111 1112",
        "Laura Schmidt met Anna Schmidt and Julia Schmidt.",
    ]
    docs = spark.createDataFrame([(i, t, i, str(i), None) for i, t in enumerate(texts)], "doc_id long, text string, again_id long, again string, n_entities long")
    rows = surrogates.pseudonymise(spark, docs, b"key").orderBy("doc_id").collect()
    assert [(r.again_id, r.again, r.n_entities) for r in rows] == [(0, "0", 4), (1, "1", 3), (2, "2", 0), (3, "3", 3)]
    given, family = rows[0].text.split()[1:3]
    assert rows[0].text == texts[0].replace("Schmidt ", f"{family} ").replace("Anna", given) and given in surrogates.GIVEN["latin", "f"]
    assert rows[1].text.startswith(f"Dr {family} wrote.") and not re.search("Priya|Gupta", rows[1].text) and rows[1].text.endswith("not GUPTA.")
    assert rows[2].text == texts[2]
    people = re.findall(rf"(\w+) {family}", rows[3].text)
    assert len(set(people)) == 3 and people[1] == given and not any(a == b for a, b in zip(people, ("Laura", "Anna", "Julia")))


def test_surrogates_of_given_names_are_one_to_one():
    for (script, gender), names in surrogates.GIVEN.items():
        for key in (b"a", b"b"):
            new = [surrogates.surrogate(key, "given", f"{script} {gender} {name}") for name in names]
            assert sorted(new) == sorted(names) and not any(a == b for a, b in zip(new, names))


def test_secrets_of_any_characters_are_replaced(spark):
    # The secrets and addresses are made up for the test.
    texts = ["password = ________", "token = приветмир", *(f"{c}@{d}.example" for c in "abcdefghijklmnopqrstuvwxyz" for d in "abcdefghijklmnopqrstuvwxyz")]
    rows = surrogates.pseudonymise(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"key").collect()
    new = {r["doc_id"]: r["text"] for r in rows}
    assert new[0].startswith("password = ") and new[1].startswith("token = ") and not set(new[1][8:]) & set("приветмир")
    assert len(set(new.values())) == len(texts) and not set(new.values()) & set(texts)


@pytest.mark.parametrize(
    ("text", "secret"),
    [  # All of these are made up for the test.
        ('{"user": "ann", "password": "hunter22", "age": 3}', "hunter22"),
        ('{"password":"hunter22","age":3}', "hunter22"),
        ("api_key: 8c1f-Zq/77\nnext: value", "8c1f-Zq/77"),
        ('password="p@ssw0rd!"', "p@ssw0rd!"),
        ("password = 'two words \\' more'", "two words \\' more"),
        ("use password=Tr0ub4dor&3, then go on", "Tr0ub4dor&3"),
        ('password="neverclosed', "neverclosed"),
        ('{"link":"/a?token=abc123def","b":"other"}', "abc123def"),
        ("'secret' => 'open sesame'", "open sesame"),
        ('{"pwd":"abc","user":"somebody"}', ""),
        ("Token::Parse(secret == otherwise)", ""),
    ],
)
def test_secrets_are_found_whole(text, secret):
    assert [text[a:b] for a, b, kind, _ in surrogates._entities(text) if kind == "secret"] == [secret] * bool(secret)
    assert not secret or secret not in surrogates.replace_entities(text, b"key", {})[0]


def test_colliding_surrogates_draw_again(spark, monkeypatch):
    values = spark.createDataFrame([("ip", f"9.9.{i // 250}.{i % 250}") for i in range(9000)], "kind string, value string")
    again = {(r["kind"], r["value"]): r["attempt"] for r in surrogates._collisions(values, b"k", surrogates.Staging(spark, "t")).collect()}
    got = [surrogates.surrogate(b"k", "ip", r["value"], again.get(("ip", r["value"]), 0)) for r in values.collect()]
    assert again and len(set(got)) == 9000


def test_damage_is_found_where_it_is(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"<p>{i}</p>" * 300) for i in range(400)] + [(None, None, None)], "page_id long, url string, html string")
    master = fixity.archive_records(pages, 150)
    rows = {r["page_id"]: (r["archive"], r["offset"]) for r in master.collect()}
    replica = master.where("page_id <> 7 or page_id is null").withColumn("hash", F.when(F.col("page_id") == 333, "0").otherwise(F.col("hash")))
    got = {tuple(r) for r in fixity.find_damage(spark, master, replica).collect()}
    assert got == {(*rows[7], "missing"), (*rows[333], "changed")}
    assert fixity.find_damage(spark, master, master).isEmpty() and fixity.find_damage(spark, master.limit(0), master.limit(0)).isEmpty()


def test_odd_and_empty_tables(spark, odd):
    """Null ids, repeated rows, extra columns and no rows at all: every row in gives a row out."""
    bpe, items = tokenizer_path("byte_bpe_50k.json"), spark.createDataFrame([(1, "a b"), (None, None)], "item_id long, text string")
    for table in (odd, odd.limit(0)):
        n = table.count()
        assert quality.judge_documents(spark, table).count() == n
        assert near_copies.near_copy_components(spark, table).count() == n
        assert repeats.remove_repeats(spark, table).count() == n
        assert languages.identify_languages(table, languages.learn_languages(table)).count() == n
        assert surrogates.pseudonymise(spark, table).count() == n
        assert token_files.read_documents(token_files.token_segments(table, bpe)).count() == n
        assert packing.pack_documents(spark, table, bpe).where("piece = 0").count() == n
        assert decontamination.find_passages(table, items).isEmpty() and licenses.scan_licenses(table).isEmpty()
