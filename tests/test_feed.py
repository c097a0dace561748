"""Message feed: flattening, dedupe, streaming ingest with restarts, sentiment rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orchard.functions.sentiment import with_compound_score
from orchard.plans import feed as FD
from orchard.streaming import feed as st
from tests.oracle import assert_same, duck


def _python_flat(folder):
    rows = duck(folder).execute("SELECT seq, payload FROM messages").fetchall()
    out = {}
    for seq, payload in rows:
        try:
            m = json.loads(payload)
        except (json.JSONDecodeError, TypeError):
            continue
        if not isinstance(m, dict) or m.get("text") is None or not isinstance(m.get("user"), dict):
            continue
        if m["user"].get("screen_name") is None:
            continue
        ext = m.get("extended_tweet") or {}
        ts = dt.datetime.strptime(m["created_at"], "%a %b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
        out[seq] = (m.get("id"), ts, m["user"]["screen_name"], m["user"].get("followers_count"),
                    ext.get("full_text", m["text"]) if ext.get("full_text") is not None else m["text"], m.get("lang"))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flatten_matches_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    want = _python_flat(folder)
    got = {r.seq: (r.message_id, r.created_at, r.user_name, r.followers_count, r.text, r.lang)
           for r in FD.message_flatten(spark, folder).collect()}
    assert got == want


def _kept(flat):
    return {s: v for s, v in flat.items() if v[5] == "en" and "ocean" in re.split(r"[^\w]+", v[4].lower())}


def test_ingest_keeps_english_keyword_messages(spark, sf001):
    want = _kept(_python_flat(sf001))
    got = {r.seq: (r.message_id, r.created_at, r.user_name, r.followers_count, r.text, r.lang)
           for r in FD.tweet_feed_ingest(spark, sf001).collect()}
    assert got == want


def test_dedupe_counts_deliveries(spark, sf001):
    flat = _python_flat(sf001)
    per = {}
    for seq, v in sorted(flat.items()):
        if v[0] is None:
            continue
        first, n, user = per.get(v[0], (seq, 0, v[2]))
        per[v[0]] = (first, n + 1, user)
    got = {r.message_id: (r.first_seq, r.deliveries, r.user_name) for r in FD.message_dedupe(spark, sf001).collect()}
    assert got == per


def _write_chunks(folder, src, bounds, tmp):
    table = pq.read_table(os.path.join(folder, "messages.parquet"))
    seq = table.column("seq").to_pylist()
    paths = []
    for i, (lo, hi) in enumerate(bounds):
        mask = pa.array([lo <= s < hi for s in seq])
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def test_ingest_and_dedupe_survive_restart(spark, sf001, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    n = duck(sf001).execute("SELECT max(seq) + 1 FROM messages").fetchone()[0]
    cut = n // 2
    _write_chunks(sf001, str(src), [(0, cut)], tmp_path)
    staging, quarantine, ck = str(tmp_path / "staging"), str(tmp_path / "q"), str(tmp_path / "ck")
    st.run_to_end(st.start_ingest(spark, str(src), staging, quarantine, ck))
    changes, ck2 = str(tmp_path / "changes"), str(tmp_path / "ck2")
    st.run_to_end([st.start_dedupe(spark, str(src), changes, ck2)])
    # A rerun with nothing new adds nothing.
    st.run_to_end(st.start_ingest(spark, str(src), staging, quarantine, ck))
    first = st.read_staged(spark, staging).count()
    pq.write_table(pq.read_table(os.path.join(sf001, "messages.parquet")).filter(
        pa.compute.greater_equal(pa.compute.field("seq"), cut)), str(src / "part-1.parquet"))
    st.run_to_end(st.start_ingest(spark, str(src), staging, quarantine, ck))
    st.run_to_end([st.start_dedupe(spark, str(src), changes, ck2)])
    staged = st.read_staged(spark, staging)
    assert staged.count() == staged.select("seq").distinct().count() > first
    want = _kept(_python_flat(sf001))
    assert {r.seq for r in staged.collect()} == set(want)
    got = {r.message_id: r.deliveries for r in st.current_dedupe(spark, changes).collect()}
    full = {r.message_id: r.deliveries for r in FD.message_dedupe(spark, sf001).collect()}
    assert got == full
    bad = spark.read.parquet(quarantine)
    assert bad.count() == bad.select("seq").distinct().count() > 0


def test_incremental_extract_hands_rows_out_once(spark, tmp_path):
    staged_rows = [(i, i, None, "u", 1, "ocean", "en") for i in range(30)]
    staging = str(tmp_path / "staged")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    seen = []
    for run, chunk in enumerate([staged_rows[:10], staged_rows[10:25], [], staged_rows[25:]]):
        if chunk:
            spark.createDataFrame(chunk, st.STAGED_SCHEMA).write.mode("append").parquet(staging)
        got = st.extract_new(spark, staging, ck, out, str(run))
        seen += [r.seq for r in got.collect()]
        if not chunk:
            assert got.count() == 0
    assert sorted(seen) == list(range(30))


def test_sentiment_rules(spark):
    # Made-up sentences for the scoring rules.
    texts = ["good", "not good", "very good", "GOOD day", "good!!", "bad but good", "", "harbour wave", None]
    df = with_compound_score(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "s")
    s = {r.t: r.s for r in df.collect()}
    assert 0 < s["good"] < 1
    assert s["not good"] < 0
    assert s["very good"] > s["good"]
    assert s["GOOD day"] > s["good"]
    assert s["good!!"] > s["good"]
    assert s["bad but good"] > 0
    assert s[""] == 0 and s["harbour wave"] == 0 and s[None] is None


def test_sentiment_load_table(spark, sf001):
    df = FD.tweet_sentiment_load(spark, sf001)
    assert df.columns == ["user_name", "text", "sentiment"]
    rows = df.collect()
    assert rows and all(-1 <= r.sentiment <= 1 for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_volume_matches_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(FD.feed_hourly_volume(spark, folder), folder, FD.HOURLY_VOLUME_SQL)


@pytest.mark.parametrize("order", ["as sent", "latest first", "shuffled"])
def test_hourly_volume_is_the_same_for_all_cuts(spark, tmp_path, order):
    # Made-up messages: some delivered twice or more, a few with another author or hour in a later delivery.
    rng = random.Random(3)
    sent = []
    for seq in range(240):
        number = rng.randrange(150)
        when = dt.datetime(2021, 6, 1 + number % 3, number % 24, rng.randrange(60), tzinfo=dt.timezone.utc)
        message = {"created_at": when.strftime("%a %b %d %H:%M:%S %z %Y"), "id": number, "text": "the ocean", "lang": "en", "user": {"screen_name": f"u{rng.randrange(20)}"}}
        sent.append((seq, when.replace(tzinfo=None), json.dumps(message)))
    first = {}
    for seq, when, payload in sent:
        message = json.loads(payload)
        first.setdefault(message["id"], (when.replace(minute=0), message["user"]["screen_name"]))
    want = {h: (sum(x == h for x, _ in first.values()), len({u for x, u in first.values() if x == h})) for h, _ in first.values()}
    arrived = {"as sent": sent, "latest first": sent[::-1], "shuffled": rng.sample(sent, len(sent))}[order]
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for start, stop, files in ((0, 90, 1), (90, 200, 3), (200, 240, 2)):  # a restart after each
        part = spark.createDataFrame(arrived[start:stop], st.DELIVERY_SCHEMA).repartition(files)
        part.write.mode("append").parquet(str(landing))
        st.run_to_end([st.start_hourly_volume(spark, str(landing), out, str(tmp_path / "ck"), max_files_per_trigger=1)])
    assert {r.hour: (r.messages, r.authors) for r in st.read_hourly_volume(spark, out).collect()} == want


def test_hourly_volume_follows_messages_to_their_first_delivery(spark, tmp_path):
    # Made-up messages: the first moves to another day, then loses its time; the last has no id.
    def sent(seq, number, when, author):
        return seq, None, json.dumps({"created_at": when, "id": number, "text": "the ocean", "lang": "en", "user": {"screen_name": author}})

    one, two = "Tue Jun 01 09:10:00 +0000 2021", "Wed Jun 02 10:20:00 +0000 2021"
    first, second = dt.datetime(2021, 6, 1, 9), dt.datetime(2021, 6, 2, 10)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for arrived, want in (
        ([sent(5, 1, two, "a"), sent(5, 1, two, "a"), sent(9, None, two, "a")], {second: (1, 1)}),
        ([sent(3, 1, one, "b"), sent(7, 1, two, "c")], {first: (1, 1)}),
        ([sent(8, 2, one, "b"), sent(4, 3, two, "b")], {first: (2, 1), second: (1, 1)}),
        ([sent(2, 1, "soon", "b")], {first: (1, 1), second: (1, 1)}),
    ):
        spark.createDataFrame(arrived, st.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        st.run_to_end([st.start_hourly_volume(spark, landing, out, str(tmp_path / "ck"))])
        assert {r.hour: (r.messages, r.authors) for r in st.read_hourly_volume(spark, out).collect()} == want


def test_hourly_volume_calls_no_python_per_message(spark):
    kept = spark.createDataFrame([], st.STAGED_SCHEMA)
    assert "Pandas" not in st.volume_changes(kept)._jdf.queryExecution().toString()
