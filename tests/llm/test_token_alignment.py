"""Tokenizer alignment against whole-text encoding and plain counting."""

import os
from collections import Counter

import numpy as np
import pytest

from orchard.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    "the cat sat on the mat", "the cat sat on the mat", "", None, " ", "  two  spaces ", "tabs\tand\nlines \n end", "über 日本語 🙂 naïve",
    "a piece mark ▁ in the text", "<|endoftext|> </s> <s>", "x" * 3000, "word " * 2000, "don't 's 12345 ...!!", " wide　spaces\x1c here", "a\x00b",
]


def plain(texts):
    """Whole texts encoded by the libraries, their tokens compared one by one."""
    import sentencepiece
    from tokenizers import Tokenizer

    both = ta.TokenPair(open(A, encoding="utf-8").read(), open(B, "rb").read())
    a_model, b_model = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a_model.encode_special_tokens = True
    docs, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        raw = (" " + text).encode() if text else b""
        if not b"".join(both.a_bytes[k] for k in a) == raw == b"".join(both.b_bytes[k] for k in b):
            a, b = [], []
        a_ends, b_ends = (np.cumsum([len(t[k]) for k in x]).tolist() for t, x in ((both.a_bytes, a), (both.b_bytes, b)))
        edges = sorted(set(a_ends) & set(b_ends))
        groups = [
            f"{','.join(str(k) for k, e in zip(a, a_ends) if low < e <= high)}|{','.join(str(k) for k, e in zip(b, b_ends) if low < e <= high)}"
            for low, high in zip([0, *edges], edges)
        ] if len(text or "") < 5000 else None
        owner_a, owner_b = (np.searchsorted(e, np.arange(1, len(raw) + 1)) if e else [] for e in (a_ends, b_ends))
        links = [(a[i], b[j]) for i, j in sorted(set(zip(map(int, owner_a), map(int, owner_b))))]
        counts.update(links)
        docs.append((len(a), len(b), len(edges), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return docs, counts, best


@pytest.mark.parametrize(("block_links", "fan_in"), [(1 << 21, 128), (50, 2)])
def test_alignment_equals_plain_counts(spark, monkeypatch, block_links, fan_in):
    monkeypatch.setattr(ta, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(ta, "FAN_IN", fan_in)
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, block string").repartition(5, "doc_id")
    found, pairs = ta.align_tokenizers(rows, A, B, parts=7)
    docs, counts, best = plain(TEXTS)
    found = {r["id"]: r for r in found.collect()}
    assert len(found) == len(TEXTS)
    for k, (n_a, n_b, n_groups, groups, links) in enumerate(docs):
        row = found[k]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, n_groups, len(links)), TEXTS[k]
        assert groups is None or row["groups"] == ";".join(groups)
        assert row["count_sum"] == sum(counts[x] for x in links)
        assert row["n_best"] == sum(counts[x] == best[x[1]] for x in links)
    table = {(r["a"], r["b"]): (r["n"], r["best"]) for r in pairs.collect()}
    assert table == {x: (n, n == best[x[1]]) for x, n in counts.items()}


def test_merge_levels_and_frames():
    rng = np.random.default_rng(5)
    runs = []
    for size in rng.integers(1, 40, 300):
        pairs = np.unique(rng.integers(0, 200, size))
        runs.append((pairs, rng.integers(1, 9, len(pairs))))
    want = Counter()
    for pairs, totals in runs:
        want.update(dict(zip(pairs.tolist(), totals.tolist())))
    pairs, totals = ta.merge_all(runs)
    assert pairs.tolist() == sorted(want) and dict(zip(pairs.tolist(), totals.tolist())) == want
    arrays = [np.array([], int), np.array([0, 255]), np.array([1 << 40])]
    assert [x.tolist() for x in ta.unpack(ta.pack(*arrays))] == [x.tolist() for x in arrays]


def test_empty_table(spark):
    found, pairs = ta.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), A, B)
    assert found.count() == pairs.count() == 0
