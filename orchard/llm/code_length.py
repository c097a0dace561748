"""Language-model scores by context-tree weighting over bytes.

A text is coded as its words, with a space after each, and an end mark.  A
byte is eight binary decisions.  For each decision the model keeps a
Krichevsky-Trofimov estimate after every context of 0 to DEPTH preceding
bytes, whatever words they belong to, and mixes them with the weights of
context-tree weighting, which come from how well each context and those that
extend it have coded the training texts.  A context that no training text
holds has no say.

The counts are grouped sums over all training texts.  Long contexts are mixed
in runs that share their last bytes, and a block of documents is then scored
with the contexts that it uses, so neither the contexts nor the vocabulary
need to fit in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import stored
from orchard.sources.tables import read_table

#: Bytes of the longest context, and of those that all tasks share: at most 255 x 256**SHORT decisions.
DEPTH, SHORT = 5, 2
#: Text that is scored together; a longer text is a block of its own.
BLOCK_BYTES = 48_000_000
#: Text that is coded, codes that are merged, and codes that are mixed in one go.
STEP_BYTES, STEP_CODES, MIX_CODES = 1_000_000, 300_000, 50_000
END = b"\n"  # no word holds it
START = b"\n" * 6 + b" "  # stands before every text
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BITS = np.arange(8)


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end mark; null has just that."""
    return [*(text or "").encode("utf-8", "surrogatepass").translate(FOLD).split(), END]


def coded_bytes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Code of every byte to predict, text after text, and how many each text has.

    A code holds the byte in its lowest 8 bits and the DEPTH bytes before it above.
    """
    parts = [START + b" ".join(words) for words in texts]
    flat = b"".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    # Eight bytes from every place on, read as one number.
    code = np.ndarray(len(flat) - 7, ">u8", flat, strides=(1,)).astype(np.int64) & (1 << 8 * (DEPTH + 1)) - 1
    predicted = np.ones(len(flat), bool)
    predicted[(np.cumsum(sizes) - sizes)[:, None] + np.arange(len(START))] = False
    return code[predicted[7:]], sizes - len(START)


def in_steps(texts: pd.Series) -> Iterator[slice]:
    """Slices of at most about STEP_BYTES of text, or of one longer text."""
    step = np.cumsum([len(t or "") for t in texts]) // STEP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, six steps up, where it is exact to nine digits."""
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to so many zeros and ones in a row."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _decisions(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each code's eight decisions the node (a leading 1 and the bits before) and the bit."""
    byte = (code & 0xFF)[:, None]
    return (1 << BITS) | (byte >> (8 - BITS)), byte >> (7 - BITS) & 1


def _weigh(log_own: np.ndarray, log_longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node's mixture, half its own estimate and half that of longer contexts, and the weight its own has by now."""
    log_both = np.logaddexp(log_own, log_longer) - np.log(2)
    return log_both, np.exp(log_own - np.log(2) - log_both)


def mix_long_contexts(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """Mix the estimates after contexts of DEPTH down to SHORT + 1 bytes.

    All codes that share their last SHORT + 1 context bytes must be here.
    Returns the probability of a one by code and decision, NaN where no
    training text has the context, and what the decisions after SHORT bytes
    have seen: (node, zeros, ones, longer).
    """
    node, bit = _decisions(code)
    ones, zeros = (n[:, None] * bit).ravel(), (n[:, None] * (1 - bit)).ravel()
    mixed = np.full(node.size, np.nan)
    log_mix = first = None
    for depth in range(DEPTH, SHORT - 1, -1):
        context = code >> 8 & (1 << 8 * depth) - 1
        number, at, inverse = np.unique((context[:, None] << 8 | node).ravel(), return_index=True, return_inverse=True)
        one, zero = np.bincount(inverse, ones, len(number)), np.bincount(inverse, zeros, len(number))
        # Each longer context counts once, whatever the number of codes that share it.
        longer = np.zeros(len(number)) if first is None else np.bincount(inverse[first], log_mix, len(number))
        if depth == SHORT:
            return mixed.reshape(node.shape), pd.DataFrame({"node": number, "zeros": zero, "ones": one, "longer": longer})
        log_own, estimate = _log_kt(zero, one), (one + 0.5) / (zero + one + 1)
        log_mix, weight = (log_own, np.ones(len(number))) if depth == DEPTH else _weigh(log_own, longer)
        own = np.where(zero + one > 0, estimate, np.nan)[inverse]
        mixed = np.where(np.isnan(mixed), own, weight[inverse] * own + (1 - weight[inverse]) * mixed)
        first = at
    raise AssertionError("SHORT must be below DEPTH")


class ShortContexts:
    """Mixtures after 0 to SHORT bytes, ready to take in that of the longer contexts.

    For each decision after SHORT bytes: the probability of a one if no longer
    context is known, or else `base` + `slope` x that of the longer ones.
    """

    def __init__(self, nodes: pd.DataFrame) -> None:
        nodes = nodes.sort_values("node")
        number, zeros, ones, longer = (nodes[c].to_numpy() for c in ("node", "zeros", "ones", "longer"))
        levels = []
        self.node = number
        for depth in range(SHORT, -1, -1):
            log_mix, weight = _weigh(_log_kt(zeros, ones), longer)
            shorter, parent = np.unique(number & (1 << 8 * depth) - 1, return_inverse=True)
            levels.append((zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), weight, parent))
            zeros, ones, longer = (np.bincount(parent, v, len(shorter)) for v in (zeros, ones, log_mix))
            number = shorter
        self.alone, self.base, self.slope = np.full(1, 0.5), np.zeros(1), np.ones(1)
        for seen, estimate, weight, parent in reversed(levels):
            alone, base, slope = self.alone[parent], self.base[parent], self.slope[parent]
            self.alone = np.where(seen, base + slope * estimate, alone)
            self.base, self.slope = base + slope * weight * estimate, slope * (1 - weight)

    def log10(self, code: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """Log10 probability of each code's byte, given the mixture of its longer contexts."""
        node, bit = _decisions(code)
        at = np.searchsorted(self.node, (code >> 8 & (1 << 8 * SHORT) - 1)[:, None] << 8 | node)
        one = np.where(np.isnan(mixed), self.alone[at], self.base[at] + self.slope[at] * mixed)
        return np.log10(np.where(bit, one, 1 - one)).sum(1)


def byte_costs(counts: DataFrame) -> DataFrame:
    """(code, cost): log10 probability of every byte in its context, for rows of (code, n), codes repeated or not.

    Codes with n = 0 teach the model nothing but get their costs too.
    """

    def mix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def mixtures(code: np.ndarray, n: np.ndarray) -> pd.DataFrame:
            mixed, nodes = mix_long_contexts(code, n)
            rows = pd.DataFrame({"code": code, "mixed": [row.tobytes() for row in mixed.astype("<f4")]})
            return pd.concat([rows, nodes.rename(columns={"node": "code"}).assign(mixed=None)])[["code", "mixed", "zeros", "ones", "longer"]]

        code, n = np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            code, n = np.r_[code, batch["code"].to_numpy()], np.r_[n, batch["n"].to_numpy()]
            if len(code) >= MIX_CODES:
                tail = code >> 8 & (1 << 8 * (SHORT + 1)) - 1
                whole = int(np.searchsorted(tail, tail[-1]))
                if whole:
                    yield mixtures(code[:whole], n[:whole])
                    code, n = code[whole:], n[whole:]
        if len(code):
            yield mixtures(code, n)

    tail = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    runs = counts.select(tail.alias("tail"), "code", "n").repartition("tail").groupBy("tail", "code").agg(F.sum("n").alias("n"))
    mixtures = stored(
        runs.sortWithinPartitions("tail").select("code", "n").mapInPandas(mix, "code long, mixed binary, zeros double, ones double, longer double"),
        "mixtures",
    )
    sums = mixtures.where("mixed IS NULL").groupBy(F.col("code").alias("node")).agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")])
    short = counts.sparkSession.sparkContext.broadcast(ShortContexts(sums.toPandas()))

    @F.pandas_udf("float")
    def cost(code: pd.Series, mixed: pd.Series) -> pd.Series:
        long = np.frombuffer(b"".join(mixed), "<f4").reshape(-1, 8)
        return pd.Series(short.value.log10(code.to_numpy(), long), dtype="float32")

    return mixtures.where("mixed IS NOT NULL").select("code", cost("code", "mixed").alias("cost"))


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Number the rows of (id, body, train) by blocks of about BLOCK_BYTES of text."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = before + np.cumsum(pc.fill_null(pc.binary_length(batch.column("body")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            before = int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + ends // BLOCK_BYTES, pa.int64())], [*batch.schema.names, "block"])

    return rows.mapInArrow(number, "id long, body string, train boolean, block long")


class _CodeCounts:
    """Codes of one block and how often training texts hold them; new ones are merged in as they add up."""

    def __init__(self, block: int) -> None:
        self.block, self.parts, self.waiting = block, [], 0

    def add(self, code: np.ndarray, train: np.ndarray) -> None:
        inverse, each = pd.factorize(code)
        self.parts.append((each, np.bincount(inverse, train, len(each))))
        self.waiting += len(each)
        if self.waiting > STEP_CODES:
            self.merge()

    def merge(self) -> None:
        code, inverse = np.unique(np.concatenate([c for c, _ in self.parts]), return_inverse=True)
        self.parts = [(code, np.bincount(inverse, np.concatenate([n for _, n in self.parts]), len(code)))]
        self.waiting = 0

    def rows(self) -> Iterator[pd.DataFrame]:
        self.merge()
        code, n = self.parts[0]
        for k in range(0, len(code), STEP_CODES):
            yield pd.DataFrame({"code": code[k : k + STEP_CODES], "n": n[k : k + STEP_CODES].astype(np.int64), "block": self.block})


def _count_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(code, n, block) for every code of a block's texts, n from training texts only."""
    counts = None
    for batch in batches:
        for block, part in batch.groupby("block"):
            if counts is None or counts.block != block:
                if counts:
                    yield from counts.rows()
                counts = _CodeCounts(block)
            for step in in_steps(part["body"]):
                code, sizes = coded_bytes([tokens(t) for t in part["body"].iloc[step]])
                counts.add(code, np.repeat(part["train"].iloc[step].to_numpy(bool), sizes))
    if counts:
        yield from counts.rows()


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, n, block) for every word of a block's texts, n from training texts only."""
    for batch in batches:
        for block, part in batch.groupby("block"):
            learned: Counter[bytes] = Counter()
            other: set[bytes] = set()
            for body, train in zip(part["body"], part["train"], strict=True):
                (learned if train else other).update(tokens(body))
            for word in other:
                learned.setdefault(word, 0)
            yield pd.DataFrame({"word": list(learned), "n": np.fromiter(learned.values(), np.int64, len(learned)), "block": block})


def score_texts(rows: DataFrame) -> DataFrame:
    """Score rows of (id, body, train): the model learns from those where `train` is true.

    Returns id, train, n_tokens, n_known, train_tokens, base_score, score and
    bits_per_byte, one row per input row, repeated ones included.  `score` is
    the model's log10 probability of the words in their order and the end
    mark; `base_score` that of a count model over whole words.  Null and empty
    texts have the end mark alone.  Without training rows every binary
    decision is even.
    """
    held = stored(_in_blocks(rows.select("id", "body", F.coalesce("train", F.lit(False)).alias("train"))), "blocks")
    used = held.mapInPandas(_count_words, "word binary, n long, block long")
    # Each word keeps the numbers of the blocks that use it, to find its way back.
    vocabulary = stored(used.groupBy("word").agg(F.sum("n").alias("n"), F.collect_set("block").alias("blocks")), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    contexts = stored(held.mapInPandas(_count_codes, "code long, n long, block long"), "contexts")

    def score(part: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        is_word = known["word"].notna().to_numpy()
        n = dict(zip(known["word"].to_numpy()[is_word], known["n"].to_numpy()[is_word].tolist(), strict=True))
        codes, cost = (known[c].to_numpy()[~is_word] for c in ("code", "cost"))
        order = codes.argsort()
        codes, cost = codes[order], cost[order]
        out = []
        for step in in_steps(part["body"]):
            texts = [tokens(t) for t in part["body"].iloc[step]]
            code, sizes = coded_bytes(texts)
            inverse, each = pd.factorize(code)
            of_text = np.add.reduceat(cost[np.searchsorted(codes, each)].astype(float)[inverse], np.cumsum(sizes) - sizes)
            for text, in_all, size in zip(texts, of_text, sizes, strict=True):
                seen = np.fromiter(map(n.__getitem__, text), np.int64, len(text))
                base = np.log10((seen + 0.5) / (total + 0.5 * (distinct + 1))).sum()
                out.append((len(text), int((seen > 0).sum()), total, base, in_all, -in_all / np.log10(2) / size))
        found = pd.DataFrame(out, columns=["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])
        return pd.concat([part[["id", "train"]].astype({"id": "Int64"}).reset_index(drop=True), found], axis=1)

    word_rows = vocabulary.select(F.explode("blocks").alias("block"), "word", "n", F.lit(0).cast("long").alias("code"), F.lit(0).cast("float").alias("cost"))
    code_rows = contexts.select("code", "block").join(byte_costs(contexts), "code").select(
        "block", F.lit(None).cast("binary").alias("word"), F.lit(0).cast("long").alias("n"), "code", "cost"
    )
    return held.groupBy("block").cogroup(word_rows.unionAll(code_rows).groupBy("block")).applyInPandas(
        score, "id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; those whose id has a CRC-32 of 1 modulo 5 are held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), F.col("text").alias("body"), (~held_out).alias("train"))
    return score_texts(docs).select(
        F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
