"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes, and how often.

A is a byte-level BPE, B a SentencePiece model.  Two tokens are linked where
their byte ranges overlap.  How often each pair of ids is linked in the whole
corpus is counted outside memory:

1. Tasks encode texts in blocks.  A block's pair-document records are sorted by
   B id, A id and document, cut into parts by B id (radix partitioning) and
   stored as compressed runs, each with the totals of its pairs.
2. The totals of many runs are merged with a heap, in as many passes as there
   are runs for.  As all pairs of a B id lie in one part in a row, the last merge
   also finds its most frequent partners.
3. The counts go back the way that the totals came, to the runs and from them to
   the documents.  Only totals move in bulk, never a frequent id's documents.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import stored
from orchard.sources.tables import read_table

#: No token of either kind reaches over such a space, so the units between them are encoded once each.
UNIT_EDGE = re.compile(r"(?<=\S) (?=\S)")
#: Distinct units and their tokens that a task remembers; it starts anew beyond these numbers.
REMEMBERED_UNITS, REMEMBERED_TOKENS = 1_000_000, 8_000_000
#: Links of the documents that are sorted together.
BLOCK_LINKS = 1 << 21
#: Documents that are encoded together.
SLICE = 256
#: Runs that are merged together.
FAN_IN = 128
ID_BITS, PLACE_BITS = 20, 22


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of non-negative numbers as one zstd frame, each in the narrowest type."""
    narrow = [a.astype(np.min_scalar_type(int(a.max(initial=0)))) for a in arrays]
    head = json.dumps([(a.dtype.str, len(a)) for a in narrow]).encode()
    return zstandard.ZstdCompressor(1).compress(len(head).to_bytes(4, "little") + head + b"".join(a.tobytes() for a in narrow))


def unpack(frame: bytes) -> list[np.ndarray]:
    """What `pack` was given, as 64-bit numbers."""
    raw = zstandard.ZstdDecompressor().decompress(frame)
    at, out = 4 + int.from_bytes(raw[:4], "little"), []
    for kind, length in json.loads(raw[4:at]):
        out.append(np.frombuffer(raw, kind, length, at).astype(np.int64))
        at += out[-1].size * np.dtype(kind).itemsize
    return out


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first[k], first[k] + 1, ..., `count[k]` many for each k, in a row."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class Units:
    """Token ids of many units in a row, for one tokenizer."""

    def __init__(self, token_bytes: list[bytes]) -> None:
        self.size = np.array([len(t) for t in token_bytes])
        self.ids, self.first, self.count = np.zeros(1 << 20, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, tokens: list[list[int]]) -> None:
        count, used = np.array([len(t) for t in tokens]), int(self.count.sum())
        ids = np.fromiter(chain.from_iterable(tokens), np.int64, count.sum())
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), np.int64)])
        self.ids[used : used + len(ids)] = ids
        self.first, self.count = np.r_[self.first, used + np.cumsum(count) - count], np.r_[self.count, count]


class TokenPair:
    """Both tokenizers, and what was found for the units met so far."""

    def __init__(self, a_file: str, b_file: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(a_file)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(c): c for c in shown} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in shown)}
        self.a_bytes = [b""] * self.a.get_vocab_size(with_added_tokens=True)
        for token, k in self.a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[k] = bytes(byte.get(c, 0) for c in token)
        self.b_bytes = [self.b.id_to_piece(k).replace("▁", " ").encode() for k in range(self.b.get_piece_size())]
        for k in range(self.b.get_piece_size()):
            if self.b.is_byte(k):
                self.b_bytes[k] = bytes([int(self.b.id_to_piece(k)[3:5], 16)])
        if any("▁" in self.b.id_to_piece(k).lstrip("▁") for k in range(self.b.get_piece_size())):
            raise ValueError("pieces with a space after another character are not supported")
        # Ids as they are written: an A id ends with a comma or its group's bar, a B id with a comma or semicolon.
        self.written = [f"{k}{end}" for ends, ids in ((",|", self.a_bytes), (",;", self.b_bytes)) for k in range(len(ids)) for end in ends]
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.units = Units(self.a_bytes), Units(self.b_bytes)

    def learn(self, units: list[str]) -> None:
        """Encode units, texts without the space that is put before each; those that a tokenizer changes get no tokens."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + u for u in units], add_special_tokens=False)]
        b = self.b.encode(units, num_threads=1)
        for k, unit in enumerate(units):
            raw = (" " + unit).encode()
            if b"".join([self.b_bytes[t] for t in b[k]]) != raw or b"".join([self.a_bytes[t] for t in a[k]]) != raw:
                a[k], b[k] = [], []
        self.place.update(zip(units, range(len(self.place), len(self.place) + len(units)), strict=True))
        self.units[0].add(a)
        self.units[1].add(b)

    def encode(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The texts' groups; their numbers of A tokens, B tokens, groups and links; all links; the place of each link's text.

        Texts that are null, empty or changed by a tokenizer have no tokens.
        """
        if len(self.place) > REMEMBERED_UNITS or self.units[0].count.sum() > REMEMBERED_TOKENS:
            self.forget()
        split = [UNIT_EDGE.split(t) if t else [] for t in texts]
        if new := [u for u in dict.fromkeys(chain.from_iterable(split)) if u not in self.place]:
            self.learn(new)
        unit = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(units) for units in split])
        same = ~np.isin(text, text[self.units[0].count[unit] == 0])
        unit, text = unit[same], text[same]
        ids, texts_of, ends, edges = [], [], [], []
        for kind in self.units:
            ids.append(kind.ids[spread(kind.first[unit], kind.count[unit])])
            texts_of.append(np.repeat(text, kind.count[unit]))
            ends.append(np.cumsum(kind.size[ids[-1]]))
            edge = np.zeros(ends[-1][-1] + 1 if len(unit) else 1, bool)
            edge[ends[-1]] = True
            edges.append(edge)
        common = edges[0] & edges[1]
        # Every end, of either kind, closes the one stretch of bytes that a linked pair shares.
        closed = np.flatnonzero(edges[0] | edges[1])
        a, b = (np.searchsorted(e, closed) for e in ends)
        links, places = ids[1][b] << ID_BITS | ids[0][a], texts_of[0][a]
        numbers = [texts_of[0], texts_of[1], texts_of[0][common[ends[0]]], places]
        numbers = np.stack([np.bincount(x, minlength=len(texts)) for x in numbers], axis=1)
        return self._groups(ids, ends, common, numbers), numbers, links, places

    def _groups(self, ids: list[np.ndarray], ends: list[np.ndarray], common: np.ndarray, numbers: np.ndarray) -> list[str]:
        """Each text's groups, `a1,a2|b1;a3|b2,b3`, from all tokens put in the order in which they are written."""
        closed = np.cumsum(common)
        group = [closed[e - 1] for e in ends]
        before = [np.r_[0, np.cumsum(np.bincount(g, minlength=closed[-1]))] for g in group]
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        order[np.arange(len(ids[0])) + before[1][group[0]]] = 2 * ids[0] + common[ends[0]]
        order[np.arange(len(ids[1])) + before[0][group[1] + 1]] = 2 * (len(self.a_bytes) + ids[1]) + common[ends[1]]
        written, out, at = list(map(self.written.__getitem__, order.tolist())), [], 0
        for size in (numbers[:, 0] + numbers[:, 1]).tolist():
            out.append("".join(written[at : at + size])[:-1])
            at += size
        return out


def cut_runs(pairs: np.ndarray, places: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(part, totals, documents) of a block's links: its pairs with their totals, and how often each document has them."""
    b = pairs >> ID_BITS
    width = (1 << ID_BITS) // parts + 1
    side = b % parts * width + b // parts  # orders by part, then B id
    key = np.sort((side << ID_BITS | pairs & (1 << ID_BITS) - 1) << PLACE_BITS | places)
    side_pair, place = key >> PLACE_BITS, key & (1 << PLACE_BITS) - 1
    record = np.flatnonzero(np.r_[True, (side_pair[1:] != side_pair[:-1]) | (place[1:] != place[:-1])])
    times = np.diff(np.r_[record, len(place)])
    side_pair, place = side_pair[record], place[record]
    first = np.flatnonzero(np.r_[True, side_pair[1:] != side_pair[:-1]])
    totals, documents = np.add.reduceat(times, first), np.diff(np.r_[first, len(place)])
    part = (side_pair[first] >> ID_BITS) // width
    for low, high in zip(cuts := np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), [*cuts[1:], len(part)], strict=True):
        head = side_pair[first[low:high]]
        pair = ((head >> ID_BITS) % width * parts + part[low]) << ID_BITS | head & (1 << ID_BITS) - 1
        rows = slice(first[low], first[high] if high < len(first) else len(place))
        yield int(part[low]), pack(np.diff(pair, prepend=0), totals[low:high]), pack(documents[low:high], place[rows], times[rows])


def merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and totals of sorted runs, merged with a heap; equal pairs are added up."""
    tagged = heapq.merge(*((pairs << 8 | k).tolist() for k, (pairs, _) in enumerate(runs)))
    key = np.fromiter(tagged, np.int64, sum(len(p) for p, _ in runs))
    totals = np.empty(len(key), np.int64)
    totals[np.argsort(key & 255, kind="stable")] = np.concatenate([t for _, t in runs])
    first = np.flatnonzero(np.r_[True, key[1:] >> 8 != key[:-1] >> 8])
    return key[first] >> 8, np.add.reduceat(totals, first)


def merge_all(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    while len(runs) > 1:
        runs = [merge(runs[k : k + FAN_IN]) for k in range(0, len(runs), FAN_IN)]
    return runs[0]


def _run(frame: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, totals = unpack(frame)
    return np.cumsum(steps), totals


def _above(width: int) -> Column:
    """The node, of `width` many, in which a run is merged."""
    return F.pmod(F.xxhash64("node"), F.lit(width))


def _merged(runs: DataFrame, width: int) -> DataFrame:
    """The runs (part, node, totals) of each part merged to one for each of `width` nodes."""

    def add(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        pairs, totals = merge_all([_run(f) for f in group["totals"]])
        return pd.DataFrame([(*key, pack(np.diff(pairs, prepend=0), totals))], columns=["part", "node", "totals"])

    return runs.groupBy("part", _above(width).alias("node")).applyInPandas(add, "part int, node long, totals binary")


def _handed_back(runs: DataFrame, above: DataFrame, width: int) -> DataFrame:
    """(part, node, counts) of the runs: for each of their pairs the corpus count, and whether its B id has no higher one."""

    def look_up(key: tuple, runs: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        pairs, totals, best = above_run(above)
        rows = []
        for node, frame in zip(runs["node"], runs["totals"], strict=True):
            at = np.searchsorted(pairs, _run(frame)[0])
            rows.append((key[0], node, pack(np.diff(pairs[at], prepend=0), totals[at], best[at])))
        return pd.DataFrame(rows, columns=["part", "node", "counts"])

    def above_run(above: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        steps, totals, best = unpack(above["counts"][0])
        return np.cumsum(steps), totals, best

    left, right = runs.groupBy("part", _above(width)), above.groupBy("part", "node")
    return left.cogroup(right).applyInPandas(look_up, "part int, node long, counts binary")


def _with_best(run: DataFrame) -> DataFrame:
    """Mark in each part's whole run the pairs whose total is the highest of their B id."""

    @F.pandas_udf("binary")
    def mark(frames: pd.Series) -> pd.Series:
        out = []
        for frame in frames:
            pairs, totals = _run(frame)
            b = pairs >> ID_BITS
            first = np.flatnonzero(np.r_[True, b[1:] != b[:-1]])
            highest = np.repeat(np.maximum.reduceat(totals, first), np.diff(np.r_[first, len(b)]))
            out.append(pack(np.diff(pairs, prepend=0), totals, totals == highest))
        return pd.Series(out)

    return run.select("part", "node", mark("totals").alias("counts"))


def count_pairs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For runs (part, node, totals): each part's whole count (part, node, counts), and the same counts by run."""
    nodes = runs.agg(F.countDistinct("node")).first()[0]
    width = 1
    while width * FAN_IN < nodes:
        width *= FAN_IN
    levels = [(runs, width)]
    while True:
        merged = stored(_merged(*levels[-1]), "merged-runs")
        if width == 1:
            break
        width //= FAN_IN
        levels.append((merged, width))
    whole = counts = stored(_with_best(merged), "pair-counts")
    for below, width in reversed(levels):
        counts = _handed_back(below, counts, width)
    return whole, counts


def pair_table(whole: DataFrame) -> DataFrame:
    """(a, b, n, best) of every linked pair of ids, from the whole counts of `count_pairs`."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for frame in batch["counts"]:
                steps, totals, best = unpack(frame)
                pairs = np.cumsum(steps)
                yield pd.DataFrame({"a": pairs & (1 << ID_BITS) - 1, "b": pairs >> ID_BITS, "n": totals, "best": best > 0})

    return whole.select("counts").mapInPandas(rows, "a long, b long, n long, best boolean")


def encode_blocks(docs: DataFrame, a_path: str, b_path: str, parts: int, digest: bool) -> DataFrame:
    """Rows of two kinds: a document with its block, place and numbers, or a run of a block."""
    files = docs.sparkSession.sparkContext.broadcast((open(a_path, encoding="utf-8").read(), open(b_path, "rb").read()))
    schema = pa.schema(
        [(name, pa.int64()) for name in ("block", "place", "id", "n_a", "n_b", "n_groups", "n_links")]
        + [("groups", pa.string()), ("part", pa.int32()), ("totals", pa.binary()), ("documents", pa.binary())]
    )

    def table(**columns: object) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.record_batch([pa.array(columns.get(f.name, [None] * size), f.type) for f in schema], schema=schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block = TokenPair(*files.value), TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray]] = []
        n_held = n_links = 0

        def runs() -> Iterator[pa.RecordBatch]:
            if n_links:
                pairs, places = (np.concatenate(x) for x in zip(*held, strict=True))
                for part, totals, documents in cut_runs(pairs, places, parts):
                    yield table(block=[block], part=[part], totals=[totals], documents=[documents])

        for rows in (batch.slice(k, SLICE) for batch in batches for k in range(0, len(batch), SLICE)):
            groups, numbers, pairs, places = both.encode(rows["body"].to_pylist())
            if digest:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            n_a, n_b, n_groups, n = numbers.T
            place = np.arange(n_held, n_held + len(rows))
            yield table(block=[block] * len(rows), place=place, id=rows["id"], n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=n, groups=groups)
            held.append((pairs, places + n_held))
            n_held, n_links = n_held + len(rows), n_links + len(pairs)
            if n_links >= BLOCK_LINKS or n_held + SLICE > 1 << PLACE_BITS:
                yield from runs()
                block, held, n_held, n_links = block + 1, [], 0, 0
        yield from runs()

    columns = "block long, place long, id long, n_a long, n_b long, n_groups long, n_links long, groups string"
    return docs.mapInArrow(encode, f"{columns}, part int, totals binary, documents binary")


def align_tokenizers(
    docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False, parts: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every text, and count linked pairs of ids over the corpus.

    Returns one row per input row (id, n_a, n_b, n_groups, n_links, groups, and
    over its links n_best, how many have the highest count of their B id, and
    count_sum), and the table (a, b, n, best) of all pairs.  Texts get one space
    in front.  Null and empty texts, and texts that one of the tokenizers doesn't
    give back, have no tokens: zeros and empty groups.  Repeated rows count each
    time.  With `digest`, groups are replaced by their SHA-256.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    coded = stored(encode_blocks(rows, a_path, b_path, parts, digest), "token-blocks")
    runs = coded.where("part IS NOT NULL")
    whole, counts = count_pairs(runs.select("part", F.col("block").alias("node"), "totals"))

    def contribute(key: tuple, runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        known, sums = dict(zip(counts["part"], counts["counts"], strict=True)), np.zeros((0, 2), np.int64)
        for part, frame in zip(runs["part"], runs["documents"], strict=True):
            documents, place, times = unpack(frame)
            _, totals, best = (np.repeat(x, documents) for x in unpack(known[part]))
            sums = np.pad(sums, ((0, max(0, int(place.max()) + 1 - len(sums))), (0, 0)))
            np.add.at(sums, place, np.stack([times * best, times * totals], axis=1))
        return pd.DataFrame({"block": key[0], "place": np.arange(len(sums)), "n_best": sums[:, 0], "count_sum": sums[:, 1]})

    sums = runs.select("block", "part", "documents").groupBy("block").cogroup(counts.withColumnRenamed("node", "block").groupBy("block"))
    sums = sums.applyInPandas(contribute, "block long, place long, n_best long, count_sum long")
    documents = coded.where("part IS NULL").drop("part", "totals", "documents").join(sums, ["block", "place"], "left")
    return documents.drop("block", "place").fillna(0, ["n_best", "count_sum"]), pair_table(whole)


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the SentencePiece vocabulary align on every document; TOKENIZER_DIR names their folder."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found, _ = align_tokenizers(
        read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"), digest=True
    )
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
