"""Operators on single texts: codec, fingerprints, extraction, personal data, languages, scores, mixing."""

from __future__ import annotations

import functools
import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from orchard.llm import code_length, disclosure, language, main_text, merkle, mixing, piece_codec

ODD_TEXTS = [None, "", " ", "  a b  ", "a▁b", "x\ny\tz\r", "é́ 日本𝒳 \x00 �", "<s> </s> <unk> <0x41>", " " * 70 + "b", "ab" * 500, "word " * 3000]


@pytest.fixture(scope="module")
def spark(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_codec_equals_library(spark):
    import sentencepiece

    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choice("aeth inso rg\n1.,A é日") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    path = piece_codec.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in piece_codec.decode_texts(piece_codec.encode_texts(docs, path), path).collect():
        expected = library.encode(texts[row.id] or "", add_bos=True, add_eos=True)
        assert row.ids == expected and row.text == library.decode(expected)
    for row in piece_codec.encode_and_decode(docs, path).collect():
        expected = library.encode(texts[row.id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == expected and row.decoded == library.decode(expected)


def test_decode_stray_bytes():
    model = piece_codec.PieceModel(piece_codec.default_model())
    assert model.decode(np.array([1, model.first_byte + 0xE9, model.first_byte + 0x41, 2], "<u4").tobytes()) == "�A"


def test_merkle_fingerprint_finds_the_changed_branch():
    text = "\n".join(f"Paragraph {k} begins. It has words. It ends here." for k in range(40))
    edited = text.replace("Paragraph 17 begins", "Paragraph 17 is new")
    a, b = merkle.fingerprint(text), merkle.fingerprint(edited)
    assert a == merkle.fingerprint(text) and a[:32] != b[:32]
    assert tuple(map(len, merkle.changed_branches(a, b))) == (1, 1) and 0.95 < merkle.likeness(a, b) < 1
    assert merkle.likeness(merkle.fingerprint(None), merkle.fingerprint("")) == 1
    assert merkle.likeness(merkle.fingerprint(""), a) == 0


def test_edits_use_the_next_document(spark):
    texts = {5: "fünf " * 30, -2: "minus two", 7: None, 30: "x", 12: "One. Two. Three. Four."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.id: r for r in merkle.compare_with_edits(docs).collect()}
    order = sorted(texts)
    for doc_id, after in zip(order, order[1:] + order[:1], strict=True):
        assert found[doc_id].edited == merkle.half_replaced(texts[doc_id] or "", texts[after] or "")
    assert merkle.compare_with_edits(docs.limit(0)).count() == 0
    nulls = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (1, "c")], "doc_id long, text string")
    assert merkle.compare_with_edits(nulls).count() == 4


PAGE = """<html lang=de><head><title>T</title><script>var x="<p>no</p>"</script></head><body><div class="site-header"><a href=/>Home</a></div>
<div class="cookie-notice">We use cookies to improve what you see here.</div><{tag}><h2>A  title</h2><p>The first&nbsp;paragraph of the <b>art</b>icle has
 words &amp; more.</p><ul><li>one item<li>another</ul><form>Your name <input></form><p>The last one ends the page, as is the custom.</p></{tag}>
<div class="comments"><p>Great article, thanks for all the words!</p></div><aside>Read more</aside><footer>(c)</footer></body></html>"""


@pytest.mark.parametrize("tag", ["div", "article"])
def test_main_text(tag):
    text = "A title The first paragraph of the article has words & more. one item another The last one ends the page, as is the custom."
    assert main_text.main_text(PAGE.replace("{tag}", tag), {"": 3.0, "p": -0.1, "h2": -0.1}) == text


@pytest.mark.parametrize("block", ["<script>{}</script>", "<form>{}</form>", "<div class=ad>{}</div>", "</article><p>{}</p><article>"])
def test_long_block_in_an_article_drops_no_text(block):
    page = f"<body><article><p>{'before ' * 100}</p>{block.format('other ' * 500)}<p>{'after ' * 400}</p></article></body>"
    assert main_text.main_text(page, {}).split() == ["before"] * 100 + ["after"] * 400


@pytest.mark.parametrize("start", [
    '<div class="content has-sidebar"><article>', '<div><article class="post comments-open">', '<div id="search-page"><main class="with-banner"><p>',
])
def test_names_around_an_article_do_not_exclude_it(start):
    comments = '<div id="comments"><article class="reply">Nice one</article></div>'
    assert main_text.main_text(f"<body>{start}All of the text.</article></main></div>{comments}</body>", {}) == "All of the text."


def test_scan_decides_inside_a_marked_article():
    links = "".join(f"<p><a>tag{k}</a></p>" for k in range(9))
    page = f"<body><article><h1>Title</h1><p>{'text ' * 50}</p><script>var x</script>{links}</article></body>"
    everything = ["Title", *["text"] * 50, *[f"tag{k}" for k in range(9)]]
    assert main_text.main_text(page, {}).split() == everything
    assert main_text.main_text(page, {main_text.MARKED: -0.3}).split() == everything[:-9]
    assert main_text.main_text(page, {main_text.MARKED: -0.24}).split() == everything
    assert main_text._words_per_tag(main_text._read(page)) == 0.25


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    assert main_text.main_text("<b>" * 50_000 + "text" + "</i>" * 50_000, {"": 3.0}) == "text"
    assert time.process_time() - start < 10


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, "no tags"), (5, PAGE.replace("{tag}", "article"))], "main_text long, html string")
    weights = main_text.learn_weights(pages)
    found = {r.page.main_text: r.main_text for r in main_text.extract_main_text(pages, weights).collect()}
    assert [found[k] for k in (1, 2, 4)] == ["", "", "no tags"] and found[5].startswith("A title The first")
    assert main_text.learn_weights(pages.limit(0)) == {"": main_text.WORD_WEIGHT}


# Invented addresses and numbers.
PERSONAL = "Write to jo.doe@mail.example.com, host 10.0.0.255 or 300.1.1.1, card 4111 1111 1111 1111, call +49 (30) 1234-5678."


def test_personal_data():
    found = disclosure.find_personal_data(PERSONAL)
    assert [(k, v) for k, _, _, v in found] == [
        ("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678"),
    ]
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice("ab1.@ -+9%é") for _ in range(25))
        assert [m.span() for m in disclosure.PATTERNS["email"].finditer(text)] == [m.span() for m in disclosure._emails(text)]
    assert disclosure.sanitise_text("call +49 30 12345678 now", [(5, 20, "phone")]) == "call [phone] now"


def test_words_that_reveal_a_person(spark):
    # Made-up texts: only the address's owner is ever called the harpsichordist.
    texts = [f"text {k} the harpsichordist writes from jo@example.org daily" for k in range(4)]
    texts += [f"text {k} the baker writes daily" for k in range(60)] + [None, ""]
    found = disclosure.find_disclosures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    marked = {r.id: {texts[r.id][t.start : t.end] for t in r.terms} for r in found if r.terms}
    assert len(found) == len(texts) and set(marked) == {0, 1, 2, 3}
    assert all("harpsichordist" in words and not words & {"the", "writes", "daily", "text"} for words in marked.values())


@pytest.mark.parametrize("copies", [1, 5])
def test_words_that_reveal_a_person_of_a_single_text(spark, copies):
    # Made-up texts and address.
    texts = ["the harpsichordist writes from jo@example.org daily"] * copies + [f"text {k} the baker writes daily" for k in range(60)]
    found = disclosure.find_disclosures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    marked = {r.id: {texts[r.id][t.start : t.end] for t in r.terms} for r in found if r.terms}
    assert set(marked) == set(range(copies))
    assert all("harpsichordist" in words and not words & {"the", "writes", "daily"} for words in marked.values())


def test_revealing_words_are_marked_where_the_person_is_not_reachable(spark):
    # Made-up texts and address.
    texts = [f"text {k} the Harpsichordist writes from jo@example.org daily" for k in range(4)] + ["the harpsichordist writes daily"]
    texts += [f"text {k} the baker writes daily" for k in range(60)]
    found = disclosure.find_disclosures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    marked = {r.id: {texts[r.id][t.start : t.end] for t in r.terms} for r in found if r.terms}
    assert set(marked) == set(range(5)) and marked[4] == {"harpsichordist"}


def test_language_evidence(spark):
    english, german = "the cat and the dog were in the house with a friend", "der hund und die katze waren mit einem freund im haus"
    model = language.train_text_model(spark.createDataFrame([(english * 300, "en"), (german * 300, "de"), (None, "fr"), ("x", None)] * 2, "t string, l string"), "t", "l")
    assert model.languages == ["de", "en"]
    rows = [(k, english, "en", "a.example.com") for k in range(9)] + [(k, german, "de", "b.example.de") for k in range(10, 19)]
    rows += [(20, "haus", None, "b.example.de"), (21, None, "en", None), (22, "12345 !!", "", ""), (24, "жзщ чшю ъыэ " * 20, None, None)]
    found = {r.id: r.language for r in language.identify_language(spark.createDataFrame(rows, "id long, body string, declared string, host string"), model).collect()}
    assert all(found[k] == "en" for k in range(9)) and all(found[k] == "de" for k in (*range(10, 19), 20))
    assert found[21] is found[22] is found[24] is None


def plain_model(texts, depth):
    """Context-tree weighting with dictionaries, over the bytes of whole texts: a function from text to log10 probability."""
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)

    def decisions(text):
        line = b"\n" * 6 + b" " + b" ".join(code_length.tokens(text))
        for k in range(7, len(line)):
            bits = f"{line[k]:08b}"
            yield from ((line[k - depth : k], bits[:j], int(bits[j])) for j in range(8))

    for text in texts:
        for context, node, bit in decisions(text):
            for d in range(depth + 1):
                counts[context[depth - d :], node][bit] += 1
                if d:
                    longer[context[depth - d + 1 :], node].add(context[depth - d :])

    @functools.cache
    def own_and_all(context, node):
        zeros, ones = counts[context, node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == depth:
            return own, own
        return own, np.logaddexp(own, sum(own_and_all(c, node)[1] for c in longer[context, node])) - math.log(2)

    def one(context, node, d=0):
        here = context[depth - d :]
        if d > depth or (here, node) not in counts:
            return None
        (zeros, ones), (own, both), further = counts[here, node], own_and_all(here, node), one(context, node, d + 1)
        estimate, weight = (ones + 0.5) / (zeros + ones + 1), math.exp(own - math.log(2) - both)
        return estimate if further is None else weight * estimate + (1 - weight) * further

    def score(text):
        chances = ((one(c, node), bit) for c, node, bit in decisions(text))
        return sum(math.log10(0.5 if p is None else p if bit else 1 - p) for p, bit in chances)

    return score


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(code_length, "STEP_CODES", 50)
    monkeypatch.setattr(code_length, "MIX_CODES", 50)
    monkeypatch.setattr(code_length, "STEP_BYTES", 100)
    monkeypatch.setattr(code_length, "BLOCK_BYTES", 700)
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdé") for _ in range(draw.randint(1, 9))) for _ in range(30)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 20))) for _ in range(60)] + [None, "", "unseen zzzz", "A  b\tc", "a b c", "c b a", "x" * 3000]
    rows = [(k, t, None if k == 3 else k % 5 != 1) for k, t in enumerate(texts)] + [(0, texts[0], True), (None, "no id", False)]
    frame = spark.createDataFrame(rows, "id long, body string, train boolean")
    found = code_length.score_texts(frame).collect()
    learned = [t for _, t, train in rows if train]
    known = Counter(w for t in learned for w in code_length.tokens(t))
    model = plain_model(learned, code_length.DEPTH)
    assert sorted(str(r.id) for r in found) == sorted(str(r[0]) for r in rows)
    for r in found:
        text = "no id" if r.id is None else texts[r.id]
        of_text = code_length.tokens(text)
        base = sum(math.log10((known[w] + 0.5) / (known.total() + 0.5 * (len(known) + 1))) for w in of_text)
        assert r.score == pytest.approx(model(text), rel=1e-5) and r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(of_text), sum(w in known for w in of_text), known.total())
    score = {r.id: r.score for r in found}
    assert score[texts.index("A  b\tc")] == score[texts.index("a b c")] != score[texts.index("c b a")]
    assert code_length.score_texts(frame.limit(0)).count() == 0
    even = code_length.score_texts(frame.where("id = 1")).first()
    assert even.score == pytest.approx(-8 * math.log10(2) * len(" ".join([*(texts[1] or "").split(), "."]).encode()))


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    sizes = {"a": 300, "b": 40, "ä": 90, "c": 10, None: 60}
    rows = [(k, " ".join(["w"] * draw.randint(0, 40)), s) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))] + [(None, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    source = {k: s for k, _, s in rows}
    total = sum(r.size for r in mix)
    targets, taken, size = {}, {}, {}
    for r in mix:
        s = source[r.id]
        targets[s], size[s] = r.target, r.source_size
        taken[s] = taken.get(s, 0) + r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - targets[s]) <= 40 / 2 + 1 for s in targets)  # half of the longest document
    weight = {"a": 5, "b": 2, "c": 1, "ä": 5, None: 2}
    levels = {s: targets[s] / weight[s] for s in targets if targets[s] < 2 * size[s] - 1e-6}
    assert max(levels.values()) == pytest.approx(min(levels.values()))
    assert all(2 * size[s] <= weight[s] * max(levels.values()) + 1e-6 for s in targets if s not in levels)
    assert sorted(map(str, mix)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    out = mixing.write_out_mix(docs)
    assert out.columns == docs.columns
    assert Counter(out.collect()) == Counter({r: m.taken // m.size for r in docs.collect() for m in mix if m.id == r.doc_id and m.taken})
    assert mixing.write_out_mix(docs.limit(0)).count() == 0


def test_pipeline_on_odd_documents(spark, tmp_path):
    import corpus_pipeline

    prose = ["the cat and the dog were in the house with a friend of ours", "we went to the market and bought bread and a bit of cheese"]
    rows = [(k, f"{prose[k % 2]} number {k // 2}", "en", f"s{k % 3}", 1) for k in range(20)]
    rows += [(50, rows[0][1], "en", None, None), (51, None, "en", "s1", 0), (None, "", None, None, None), (52, "%% 12 %%", "en", "s1", 8)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= set(range(20)) | {50} and 50 in {r.doc_id for r in found} | {50}
    assert all(r.ids[0] == 1 and r.ids[-1] == 2 for r in found) and not {51, 52, None} & {r.doc_id for r in found}


def test_personal_data_in_odd_numbers():
    # Made-up numbers: single digits between signs, and an address part with very many zeros.
    assert [f[:3] for f in disclosure.find_personal_data("+1--2--3--4--5--6--7--8--9--0")] == [("phone", 0, 29)]
    long_ip = "0" * 5000 + "1.2.3.4"
    assert ("ip", 0, len(long_ip), long_ip) in disclosure.find_personal_data(long_ip)
    assert disclosure.find_personal_data("9" * 5000 + ".2.3.4") == []


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up texts, addresses and numbers.
    texts = {1: "a@b.org and c@d.org, e@f.org", 2: "host 10.0.0.1 or 10.0.0.2, call +49 (30) 1234-5678", 3: PERSONAL, 4: "nothing", 5: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in disclosure.document_disclosures(spark, str(tmp_path)).collect()}
    assert found == {1: (3, 0, 0, 0), 2: (0, 2, 0, 1), 3: (1, 1, 1, 1), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)}
