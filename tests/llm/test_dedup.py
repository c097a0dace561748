"""Exact, near and line duplicates against brute force on small rows."""

from __future__ import annotations

import itertools
import os
import random

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orchard.llm import exact_dedup, fuzzy_lines, simhash
from orchard.llm.components import connected_components

ROWS = [
    (1, "One text", "a"), (2, "one TEXT", "b"), (3, None, "a"), (4, "", None), (5, "ÉTÉ", "a"), (6, "été", "a"),
    (7, "x" * 200_000, "a"), (None, "one text", "a"), (9, "only", "c"), (9, "only", "c"), (None, "nameless", None),
]
SCHEMA = "doc_id long, text string, kept string"  # the last column's name clashes with one of the results


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def folded(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)], ids=["hash", "colliding hash"])
def test_exact_copies(docs, content_hash):
    found = exact_dedup.copy_classes(docs, keep="max", content_hash=content_hash).collect()
    assert len(found) == len(ROWS)
    texts = {}
    for doc_id, text, _ in ROWS:
        texts.setdefault(folded(text), []).append(doc_id)
    assert sorted((r.group_size, r.keep_id or -1) for r in found) == sorted(
        (len(ids), max((i for i in ids if i), default=-1)) for ids in texts.values() for _ in ids
    )
    assert sum(r.kept for r in found) == len(texts) and all(r.id == r.keep_id for r in found if r.kept)


def test_drop_copies_keeps_columns_and_empty_tables(docs, spark):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 7
    assert exact_dedup.drop_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_document_copies_match_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    duckdb.execute(f"CREATE OR REPLACE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = duckdb.sql(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.document_copies(spark, folder).collect())) == sorted(expected)


def plain_fingerprint(text, width=3):
    words = [w for w in folded(text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + width]), 42) for k in range(max(1, len(words) - width + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    for text in (None, "", "one", "One two", "a b c", "a b c d\te\nf a b c", "É é " * 50):
        assert simhash.fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_near_fingerprints_lose_no_pair(spark, distance):
    base = [0, -1, 0x0123456789ABCDEF, 1 << 62]
    flips = [(), (0,), (31,), (32,), (63,), (0, 1), (5, 40), (33, 62), (1, 2, 3), (3, 35, 60), (1, 2, 40, 41, 63)]
    prints = {(b ^ sum(1 << k for k in f)) % 2**64 for b in base for f in flips}
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    found = simhash.near_fingerprints(spark.createDataFrame(signed, "bits long"), distance).collect()
    expected = {(a, b) for (a,), (b,) in itertools.permutations(signed, 2) if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_near_duplicates_keep_one_of_a_group(docs, spark):
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(ROWS)
    groups = {r.component_id: [x for x in found if x.component_id == r.component_id] for r in found}
    assert all(sum(x.kept for x in g) == 1 for g in groups.values())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({plain_fingerprint(t) for _, t, _ in ROWS})
    assert simhash.drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{k: 0 for k in range(1, 51)}, **{k: 100 for k in range(101, 130)}, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over the lazy dog and runs far away into the deep dark forest at night"
    texts = [
        (1, f"{line}\n\nunique one"), (2, f"{line}!\nshort"), (3, f"short\n{line.replace('fox', 'fog')}\n\n"), (4, None), (5, ""),
        (6, "something else entirely that no other line of the corpus resembles at all"), (7, "short\nshort"),
    ]
    found = {r.id: (r.n_lines, r.dropped) for r in fuzzy_lines.mark_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert fuzzy_lines.similarity(line, line.replace("fox", "fog")) >= 0.8
    assert found == {1: (3, []), 2: (2, [0]), 3: (4, [0, 1]), 4: (1, []), 5: (1, []), 6: (1, []), 7: (2, [0, 1])}
    assert fuzzy_lines.without_lines(texts[2][1], [0, 1]) == "\n"


def test_short_lines_that_differ_in_a_character_or_word(spark):
    rows = [
        "Printed on 12 March, page 7 of the yearly report", "Printed on 12 March, page 8 of the yearly report",
        "All rights to these texts and pictures remain with Miller and the publishing house, London",
        "All rights to these texts and pictures remain with Becker and the publishing house, London", "Printed by hand in a small shop",
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r.id for r in fuzzy_lines.mark_repeated_lines(docs).collect() if r.dropped} == {1, 3}


def test_line_similarity_is_exact():
    rng = random.Random(2)
    lines = ["", "ab", "abcd", "🙂🙂🙂🙂x", "aaaaaaa", "\uffff\ud800abc"] + ["".join(rng.choices("ab \u20ac🙂" if k % 3 == 0 else "abc\u00e9", k=rng.randrange(1, 30))) for k in range(40)]

    def plain(t):
        t = t.ljust(4, "\0")
        return {t[k : k + 4] for k in range(len(t) - 3)}

    for a in lines:
        for b in lines:
            assert fuzzy_lines.similarity(a, b) == len(plain(a) & plain(b)) / len(plain(a) | plain(b))


def test_lines_are_linked_as_by_comparing_all_pairs(spark):
    # Made-up lines: families of copies with a few changed letters, one large, among lines of the same words.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 8))) for _ in range(120)]
    lines = [" ".join(rng.choices(words, k=rng.randrange(8, 30))) for _ in range(250)]
    for family in [*range(60), *[0] * 90]:
        changed = list(lines[family])
        for _ in range(rng.randrange(1, 5)):
            changed[rng.randrange(len(changed))] = rng.choice("xyz")
        lines.append("".join(changed))
    sets = [fuzzy_lines.shingles(t) for t in lines]
    true = [(i, j) for j in range(len(lines)) for i in range(j) if fuzzy_lines.jaccard(sets[i], sets[j]) >= 0.8]
    roots = dict(fuzzy_lines.similar_lines(spark.createDataFrame([(t,) for t in lines], "body string")).collect())
    keys = [fuzzy_lines.line_key(t) for t in lines]
    group = [roots.get(k, k) for k in keys]
    assert sum(group[i] == group[j] for i, j in true) >= 0.98 * len(true) > 100
    parent = list(range(len(lines)))
    for i, j in true:  # no line is linked that all pairs would not link
        old, new = parent[j], parent[i]
        parent = [new if p == old else p for p in parent]
    assert all(parent[i] == parent[j] for j in range(len(lines)) for i in range(j) if group[i] == group[j])


def test_pairs_of_fingerprints_are_found_without_a_broadcast(spark, capsys):
    prints = spark.createDataFrame([(k << 7,) for k in range(50)], "bits long")
    simhash.near_fingerprints(prints, 2).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_no_link_is_lost_under_a_crowded_key(spark, monkeypatch):
    # Made-up lines: pairs that differ in a letter, all with a long part in common, and all under one key.
    monkeypatch.setattr(fuzzy_lines, "band_keys", lambda lines: np.zeros((len(lines), fuzzy_lines.BANDS), np.int64))
    monkeypatch.setattr(fuzzy_lines, "sketches", lambda lines: np.zeros((len(lines), 2), np.int64))
    rng, letters = random.Random(3), "abcdefghijklmnopqrstuvwxyz"
    common, pairs = "".join(rng.choices(letters, k=60)), []
    for _ in range(40):
        line = common + "".join(rng.choices(letters, k=60))
        pairs.append((line, line[:-1] + "!"))
    found = dict(fuzzy_lines.similar_lines(spark.createDataFrame([(t,) for pair in pairs for t in pair], "body string")).collect())
    keys = [sorted(map(fuzzy_lines.line_key, pair)) for pair in pairs]
    assert found == {b: a for a, b in keys}
