"""Lyrics corpus, links, tokens, TF-IDF and naive Bayes against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from html.parser import HTMLParser

import regex
import pytest
from pyspark.sql import functions as F

from orchard.functions.html import find_elements
from orchard.operators import text as tx
from orchard.plans import lyrics as L
from tests.oracle import duck


class _Collect(HTMLParser):
    """Text of elements whose attribute equals a value; comments and scripts skipped."""

    def __init__(self, attr, value):
        super().__init__(convert_charrefs=True)
        self.attr, self.value = attr, value
        self.stack, self.found, self.in_script = [], [], False

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.in_script = True
            return
        if tag in ("br", "img", "meta", "link", "hr", "input"):
            return
        if self.stack:
            self.stack[-1][1] += 1 if tag == self.stack[-1][0] else 0
            self.stack[-1][3].append(tag)
        if dict(attrs).get(self.attr) == self.value and not self.stack:
            self.stack.append([tag, 0, [], []])
            self.found.append(self.stack[-1][2])

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.in_script = False
            return
        if self.stack and tag == self.stack[-1][0]:
            if self.stack[-1][1] == 0:
                self.stack.pop()
            else:
                self.stack[-1][1] -= 1

    def handle_data(self, data):
        if self.stack and not self.in_script:
            self.stack[-1][2].append(data)


def _elements(page, attr, value):
    p = _Collect(attr, value)
    p.feed(page)
    return ["".join(parts) for parts in p.found]


def _pages(folder):
    return duck(folder).execute("SELECT * FROM lyric_pages").df()


def _expected_corpus(folder):
    pages = _pages(folder)
    songs = pages[pages.kind == "song"].sort_values(["fetched_at", "page_id"])
    kept = songs.groupby(["artist", "title"], dropna=False).tail(1)
    out = {}
    for r in kept.itertuples():
        for i, t in enumerate(_elements(r.html, "id", "lyric-body-text"), start=1):
            out[(r.page_id, i)] = (r.artist, t.lower().replace("\n", " "))
    return out


def test_elements_follow_nesting_and_exact_values():
    # Pages made up for this test.
    page = """<p>no</p><div id="song"><div>one &amp; </div>two<br>three<script>"<b id='song'>"</script></div>
    <!-- <i id="song">no</i> --><i id="SONG">no</i><b id=song><a href="/x?a=1&amp;b=2">link</a><a href='/y'>s</a></b>"""
    assert find_elements(page, "id", "song") == [
        {"text": "one & twothree", "href": None},
        {"text": "links", "href": "/x?a=1&amp;b=2"},
    ]
    assert find_elements(None, "id", "song") == find_elements("", "id", "song") == []
    assert find_elements("<p id=song>left open", "id", "song") == [{"text": "left open", "href": None}]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_corpus_matches_html_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    want = _expected_corpus(folder)
    got = {(r.page_id, r.element_no): (r.artist, r.text) for r in L.lyrics_corpus_build(spark, folder).collect()}
    assert got == want


def test_song_links_match_html_parser(spark, sf001):
    pages = _pages(sf001)
    want = {}
    for r in pages[pages.kind == "index"].itertuples():
        p = _Collect("class", "tal qx")
        p.feed(r.html)
        for i, t in enumerate(p.found[:20], start=1):
            want[(r.page_id, i)] = "".join(t)
    got = {(r.page_id, r.position): r.title for r in L.extract_song_links(spark, sf001).collect()}
    assert got == want
    urls = L.extract_song_links(spark, sf001).select("url").collect()
    assert all(u.url.startswith("https://lyrics.example/") for u in urls)


def test_tokens_counts_and_tfidf(spark, sf001):
    corpus = {k: v for k, v in _expected_corpus(sf001).items()}
    stop = set(tx.english_stop_words())
    tokens = {k: [t for t in regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower()) if t not in stop] for k, (_, text) in corpus.items()}
    got = {(r.page_id, r.element_no): list(r.tokens) for r in L.tokenize(spark, sf001).collect()}
    assert got == tokens
    counts = {(k[0], k[1], t): n for k, toks in tokens.items() for t, n in Counter(toks).items()}
    got_counts = {(r.page_id, r.element_no, r.term): r.n for r in L.term_counts(spark, sf001).collect()}
    assert got_counts == counts
    N = len(tokens)
    dfreq = Counter(t for toks in tokens.values() for t in set(toks))
    weights = {}
    for k, toks in tokens.items():
        raw = {t: n * (math.log((1 + N) / (1 + dfreq[t])) + 1) for t, n in Counter(toks).items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            weights[(k[0], k[1], t)] = v / norm
    got_w = {(r.page_id, r.element_no, r.term): r.weight for r in L.tfidf_weights(spark, sf001).collect()}
    assert got_w.keys() == weights.keys()
    assert all(abs(got_w[k] - weights[k]) < 1e-9 for k in weights)


def test_top_terms_ranks(spark, sf001):
    corpus = _expected_corpus(sf001)
    stop = set(tx.english_stop_words())
    per = defaultdict(Counter)
    for (_, _), (artist, text) in corpus.items():
        per[artist].update(t for t in regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower()) if t not in stop)
    want = {}
    for artist, c in per.items():
        for i, (t, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:100], start=1):
            want[(artist, i)] = (t, n)
    got = {(r.artist, r.rank): (r.term, r.n) for r in L.top_terms(spark, sf001).collect()}
    assert got == want


def test_naive_bayes_probabilities_sum_to_one(spark, sf001):
    rows = L.naive_bayes_fit(spark, sf001).collect()
    sums = defaultdict(float)
    for r in rows:
        sums[r.artist] += math.exp(r.log_prob)
    assert all(abs(s - 1) < 1e-9 for s in sums.values())


def test_naive_bayes_of_odd_pages(spark, tmp_path):
    # Made-up pages: one comes twice, one has no HTML, one no words, one no artist.
    texts = [(1, "a", "tide tide harbour"), (2, "b", "harbour"), (2, "b", "harbour"), (3, "b", None), (4, "a", ""), (5, None, "tide")]
    rows = [(k, artist, "song", f"song {k}", dt.datetime(2021, 6, 1), None if t is None else f'<p id="lyric-body-text">{t}</p>') for k, artist, t in texts]
    pages = spark.createDataFrame(rows, "page_id long, artist string, kind string, title string, fetched_at timestamp_ntz, html string")
    pages.write.parquet(str(tmp_path / "lyric_pages.parquet"))
    model = L.naive_bayes_fit(spark, str(tmp_path))
    assert "html" not in model._jdf.queryExecution().toString()  # pages are parsed once, before
    weights = {"a": {"tide": 2 / 5**0.5, "harbour": 1 / 5**0.5}, "b": {"tide": 0, "harbour": 2}, None: {"tide": 0, "harbour": 0}}
    share = {"a": 2 / 5, "b": 2 / 5, None: 1 / 5}
    want = {(c, t): (math.log((w + 1) / (sum(of.values()) + 2)), math.log(share[c])) for c, of in weights.items() for t, w in of.items()}
    found = {(r.artist, r.term): (r.log_prob, r.log_prior) for r in model.collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


def test_undersample_balances(spark, sf001):
    rows = L.undersample(spark, sf001).collect()
    per = Counter(r.artist for r in rows)
    corpus = Counter(a for a, _ in _expected_corpus(sf001).values())
    assert set(per) == set(corpus) and len(set(per.values())) == 1
    assert next(iter(per.values())) == min(corpus.values())
    again = {(r.page_id, r.element_no) for r in L.undersample(spark, sf001).collect()}
    assert again == {(r.page_id, r.element_no) for r in rows}


def _dense_predictions(docs, train, terms, alpha=1.0):
    """Naive Bayes with a score for every document and label; docs and train hold term weights."""
    labels = sorted({label for label, _ in train})
    scores = {}
    for label in labels:
        own = [w for a, w in train if a == label]
        sums = {t: sum(w.get(t, 0) for w in own) for t in terms}
        total = sum(sums.values()) + alpha * len(terms)
        scores[label] = (math.log(len(own) / len(train)), {t: math.log((sums[t] + alpha) / total) for t in terms})
    return [min(labels, key=lambda a: (-round(scores[a][0] + sum(x * scores[a][1][t] for t, x in w.items()), 9), a)) for w in docs]


def test_sparse_scores_predict_as_dense_ones(spark):
    rng = random.Random(8)
    terms = [f"w{k}" for k in range(30)]
    train = [(rng.choice("abcdeffff"), {rng.choice(terms): rng.random() * 3 for _ in range(rng.randrange(0, 5))}) for _ in range(60)]
    docs = [{rng.choice(terms): rng.random() * 9 for _ in range(rng.randrange(0, 4))} for _ in range(200)]
    to_rows = [(k, t, x) for k, (_, w) in enumerate(train) for t, x in w.items()]
    labelled = spark.createDataFrame([(k, a) for k, (a, _) in enumerate(train)], "k int, label string")
    model = tx.sparse_bayes_fit(spark.createDataFrame(to_rows, "k int, term string, weight double").join(labelled, "k"), labelled, "label", len(terms))
    weights = spark.createDataFrame([(k, t, x) for k, w in enumerate(docs) for t, x in w.items()], "k int, term string, weight double")
    found = dict(tx.sparse_bayes_predict(weights, spark.range(len(docs)).select(F.col("id").cast("int").alias("k")), model, ["k"], "label").collect())
    assert [found[k] for k in range(len(docs))] == _dense_predictions(docs, train, terms)


def test_labels_that_share_all_words_are_scored_in_blocks(spark, monkeypatch):
    # Made-up weights: every label has every word, and labels 10 apart are equal but for their names.
    monkeypatch.setattr(tx, "BLOCK", 50)
    names, terms = [f"l{k:03}" for k in range(300)], [f"t{k}" for k in range(12)]
    gain = {(k, t): random.Random(f"{k % 10} {t}").random() for k in range(300) for t in terms}
    labels = spark.createDataFrame([(n, -1.0, -2.0) for n in names], "label string, start double, slope double")
    gains = spark.createDataFrame([(names[k], t, g) for (k, t), g in gain.items()], "label string, term string, gain double")
    docs = [{t: random.Random(f"{d} {t}").random() for t in terms} for d in range(120)]
    weights = spark.createDataFrame([(d, t, w) for d, doc in enumerate(docs) for t, w in doc.items()], "k long, term string, weight double")
    found = tx.sparse_bayes_predict(weights, spark.range(120).withColumnRenamed("id", "k"), tx.SparseBayes(labels, gains), ["k"], "label")
    best = {d: names[max(range(10), key=lambda k: sum(w * gain[k, t] for t, w in doc.items()))] for d, doc in enumerate(docs)}
    assert dict(found.collect()) == best


def test_classifier_beats_the_most_common_artist(spark, sf001, tmp_path):
    rows = L.lyrics_artist_classifier(spark, sf001, str(tmp_path / "model")).collect()
    common = Counter(r.artist for r in rows).most_common(1)[0][1]
    assert sum(r.artist == r.predicted_artist for r in rows) > 2 * common
    texts = L.corpus_from_pages(spark.read.parquet(f"{sf001}/artist_pages.parquet")).select(*L.DOC_IDS, "text")
    again = {(r.page_id, r.element_no): r.predicted_artist for r in L.score_texts(texts, str(tmp_path / "model")).collect()}
    assert all(again[r.page_id, r.element_no] == r.predicted_artist for r in rows)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_refreshed_corpus_equals_a_build(spark, request, tmp_path, which):
    folder, path = request.getfixturevalue(which), str(tmp_path / "corpus")
    rows = L.lyrics_corpus_refresh(spark, folder, path).collect()
    built = {tuple(r) for r in L.lyrics_corpus_build(spark, folder).collect()}
    assert {tuple(r) for r in L.read_song_corpus(spark, path).collect()} == built
    songs = Counter()
    for r in sorted(rows, key=lambda r: r.fetched_on):
        songs[r.artist] += r.added
        assert r.songs == songs[r.artist] and r.pages >= r.added + r.replaced > 0
    assert sum(r.pages for r in rows) == spark.read.parquet(f"{folder}/lyric_pages.parquet").where("kind = 'song'").count()


def test_a_batch_touches_only_its_artists(spark, tmp_path):
    def pages(*rows):
        page = "<html><body><div id='lyric-body-text'>{}</div></body></html>"
        return spark.createDataFrame([(k, a, "song", t, dt.datetime(2021, 1, day), page.format(x)) for k, a, t, day, x in rows], "page_id long, artist string, kind string, title string, fetched_at timestamp_ntz, html string")

    path = tmp_path / "corpus"
    L.apply_song_pages(pages((1, "a", "t", 1, "one"), (2, "b", None, 1, "two")), str(path)).collect()
    files = {f: f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
    for _ in range(2):
        done = L.apply_song_pages(pages((3, "b", None, 2, "three"), (4, "b", None, 2, "four"), (5, "b", "u", 2, "five")), str(path)).collect()
        assert {(r.artist, r.title, r.page_id, r.text) for r in L.read_song_corpus(spark, str(path)).collect()} == {("a", "t", 1, "one"), ("b", None, 4, "four"), ("b", "u", 5, "five")}
        assert [(r.artist, r.pages, r.added + r.replaced, r.songs) for r in done] == [("b", 3, 2, 2)]
    assert {f for f in files if f.exists() and f.stat().st_mtime_ns == files[f]} == {f for f in files if "artist=a" in str(f)}


def test_a_batch_reads_only_its_artists(spark, tmp_path):
    names = ["a/b", "50% [live]", "x=y: {z}?", "Ünï *'\"#^\\", "plain", "other"]

    def pages(first, names):
        page = "<div id='lyric-body-text'>made up for the test</div>"
        rows = [(first + k, a, "song", f"t{first}", dt.datetime(2021, 1, 1 + first // 100), page) for k, a in enumerate(names)]
        return spark.createDataFrame(rows, "page_id long, artist string, kind string, title string, fetched_at timestamp_ntz, html string").repartition(4)

    path = tmp_path / "corpus"
    L.apply_song_pages(pages(0, names), str(path)).collect()
    (unread,) = path.glob("artist=other/*.parquet")
    unread.write_bytes(b"deliberately broken for the test")
    (path / "artist=other" / f".{unread.name}.crc").unlink(missing_ok=True)
    done = L.apply_song_pages(pages(100, names[:-1] + ["new"]), str(path)).collect()
    assert {r.artist: (r.added, r.replaced, r.songs) for r in done} == {a: (1, 0, 2) for a in names[:-1]} | {"new": (1, 0, 1)}
    assert all(len(list(folder.glob("*.parquet"))) == 1 for folder in path.glob("artist=*"))
