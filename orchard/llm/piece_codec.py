"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

A task encodes the distinct words of a batch together.  Their characters lie
in one flat NumPy array; each round finds the best pair of every word with a
segmented minimum, merges it in all words at once and compacts the array,
until no word has a pair left.  Words meet no merge across their edges,
because pieces hold the space mark only at their start, so a text's ids are
those of its words in a row.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.tables import read_table

MARK = "▁"  # stands for a space in pieces
WORDS = re.compile(f"{MARK}+[^{MARK}]*")
NEVER = np.iinfo(np.int32).max
#: Words whose ids a task remembers; it starts anew beyond this number.
REMEMBERED = 200_000
#: Characters whose words are held as objects at a time.
BATCH_CHARS = 1 << 20
#: Texts whose results a task holds before it sends them on.
SLICE = 256
#: Characters that are merged together.
BLOCK_CHARS = 1 << 17

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The tables of a SentencePiece BPE model that encoding and decoding need; small enough to send to every task."""

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as schema

        spec = schema.ModelProto.FromString(open(path, "rb").read())
        rules, kinds = spec.normalizer_spec, schema.ModelProto.SentencePiece
        if spec.trainer_spec.model_type != schema.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces:
            raise ValueError("only models that keep the text as it is and put a space first are supported")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.begin, self.end, self.unknown = processor.bos_id(), processor.eos_id(), processor.unk_id()
        pieces = {p.piece: k for k, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("pieces with a space after another character are not supported")
        self.first_byte = processor.piece_to_id("<0x00>")
        self.surface = [p.piece.replace(MARK, " ").encode() for p in spec.pieces]
        for k, p in enumerate(spec.pieces):
            if p.type == kinds.BYTE:
                self.surface[k] = bytes([int(p.piece[3:5], 16)])
            elif p.type == kinds.CONTROL:
                self.surface[k] = b""
        self.surface[self.unknown] = spec.trainer_spec.unk_surface.encode()
        # Symbols: the pieces, then characters that occur in pieces only.
        symbols = dict(pieces)
        for c in sorted({c for p in pieces for c in p} - set(pieces)):
            symbols[c] = len(spec.pieces) + len(symbols)
        chars = {ord(s): k for s, k in symbols.items() if len(s) == 1}
        self.char_symbol = np.full(0x110000, -1, np.int32)
        self.char_symbol[list(chars)] = list(chars.values())
        # Pairs of symbols that join to a piece; equal scores get equal ranks, of which the leftmost goes first.
        scores = np.unique([-spec.pieces[k].score for k in pieces.values()])
        pairs = {
            symbols[p[:cut]] << 32 | symbols[p[cut:]]: (int(np.searchsorted(scores, -spec.pieces[k].score)), k)
            for p, k in pieces.items()
            for cut in range(1, len(p))
            if p[:cut] in symbols and p[cut:] in symbols
        }
        self.pair = np.array(sorted(pairs), np.int64)
        self.pair_rank, self.pair_piece = np.array([pairs[k] for k in self.pair.tolist()], np.int32).reshape(-1, 2).T.copy()

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of each pair of symbols; rank NEVER if they don't join."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        known = (self.pair[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_rank[at], NEVER).astype(np.int32), self.pair_piece[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit numbers."""
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = self.char_symbol[text]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        place = np.arange(len(text))  # of a symbol's first character
        rank = np.full(len(text), NEVER, np.int32)  # of the pair that begins here
        inside = word[:-1] == word[1:]
        rank[:-1][inside] = self.look_up(symbol[:-1][inside], symbol[1:][inside])[0]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            if (best == NEVER).any():  # words without a pair leave
                out = np.repeat(best == NEVER, sizes)
                done.append((place[out], symbol[out]))
                symbol, word, place, rank = (x[~out] for x in (symbol, word, place, rank))
                sizes, best = sizes[best != NEVER], best[best != NEVER]
                if not len(symbol):
                    break
            at = self._merges(symbol, word, rank, np.repeat(best, sizes))
            symbol[at] = self.look_up(symbol[at], symbol[at + 1])[1]
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            symbol, word, place, rank = (x[stay] for x in (symbol, word, place, rank))
            at -= np.arange(len(at))
            for k in (at, at[at > 0] - 1):  # pairs with a new symbol
                has_next = np.flatnonzero((k + 1 < len(word)) & (word[np.minimum(k + 1, len(word) - 1)] == word[k]))
                rank[k] = NEVER
                rank[k[has_next]] = self.look_up(symbol[k[has_next]], symbol[k[has_next] + 1])[0]
        return self._gather(words, text, done)

    def _merges(self, symbol: np.ndarray, word: np.ndarray, rank: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Where this round merges: all places of a word's best pair, from the left, without overlap.

        If one of the merges would give rise to a pair as good or better, which
        must then go before the others, only the word's leftmost place counts.
        """
        at = np.flatnonzero(rank == best)
        run = np.r_[True, np.diff(at) != 1]
        offset = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        at = at[offset % 2 == 0]
        leftmost = np.r_[True, word[at[1:]] != word[at[:-1]]]
        if leftmost.all():
            return at
        joined = self.look_up(symbol[at], symbol[at + 1])[1]
        last = len(symbol) - 1
        after, before = np.minimum(at + 2, last), np.maximum(at - 1, 0)
        adjoins = np.r_[False, at[1:] - at[:-1] == 2]  # then the merge before is the left neighbour
        left = np.where(adjoins, np.r_[joined[:1], joined[:-1]], symbol[before])
        new = np.minimum(
            np.where((at + 2 <= last) & (word[after] == word[at]), self.look_up(joined, symbol[after])[0], NEVER),
            np.where((at > 0) & (word[before] == word[at]), self.look_up(left, joined)[0], NEVER),
        )
        starts = np.flatnonzero(leftmost)
        one_by_one = np.minimum.reduceat(new, starts) <= best[at[starts]]
        return at[leftmost | ~np.repeat(one_by_one, np.diff(np.r_[starts, len(at)]))]

    def _gather(self, words: list[str], text: np.ndarray, done: list[tuple[np.ndarray, np.ndarray]]) -> list[bytes]:
        """The ids in text order, cut into words; characters that are no piece become the ids of their bytes."""
        place, symbol = (np.concatenate(x) if done else np.zeros(0, int) for x in zip(*done or [((), ())], strict=True))
        order = np.argsort(place)
        place, symbol = place[order], symbol[order]
        ends = np.searchsorted(place, np.cumsum([len(w) for w in words]))
        odd = np.flatnonzero((symbol < 0) | (symbol >= len(self.surface)))
        raw = [chr(c).encode("utf-8", "replace") for c in text[place[odd]].tolist()]
        counts = np.ones(len(symbol), int)
        counts[odd] = [len(b) for b in raw]
        ids = np.repeat(symbol, counts).astype("<u4")
        if len(odd):
            ids[np.repeat(np.isin(np.arange(len(symbol)), odd), counts)] = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32) + self.first_byte
        ends, out = np.r_[0, np.cumsum(counts)][ends] * 4, ids.tobytes()
        return [out[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode(self, texts: Iterable[str | None], known: dict[str, bytes] | None = None) -> list[bytes]:
        """Ids of each text, begin and end included, as little-endian unsigned 32-bit numbers; null is the empty text."""
        known, out = {} if known is None else known, []
        batch, chars = [], 0
        for text in texts:
            batch.append(text)
            chars += len(text or "")
            if chars >= BATCH_CHARS:
                out += self._encode_batch(batch, known)
                batch, chars = [], 0
        return out + self._encode_batch(batch, known)

    def _encode_batch(self, texts: list[str | None], known: dict[str, bytes]) -> list[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
        begin, end = (np.array([k], "<u4").tobytes() for k in (self.begin, self.end))
        split = [WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in known]
        while new:
            count, chars = 0, 0
            while count < len(new) and (not count or chars + len(new[count]) <= BLOCK_CHARS):
                chars += len(new[count])
                count += 1
            known.update(zip(new[:count], self.encode_words(new[:count]), strict=True))
            new = new[count:]
        return [begin + b"".join(map(known.__getitem__, words)) + end for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids as `encode` returns them; begin and end say nothing, each stray byte becomes U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        raw = b"".join(map(self.surface.__getitem__, numbers))
        first = next((k for k in numbers if self.surface[k]), None)
        if first is not None and not self.first_byte <= first < self.first_byte + 256 and first != self.unknown:
            raw = raw.removeprefix(b" ")  # the one put first
        return raw.decode("utf-8", "each_byte")


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the SentencePiece ids of every text with begin and end, as an array of int.

    Equal to the library's own `encode(text, add_bos=True, add_eos=True)`.
    Null and empty texts have just begin and end.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, bytes] = {}
        for texts in batches:
            for k in range(0, len(texts), SLICE):
                yield pd.Series([np.frombuffer(b, "<i4") for b in model.value.encode(texts[k : k + SLICE], known)])

    return docs.select(F.col(id_col).alias("id"), ids(text_col).alias("ids"))


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded): as `encode_texts`, but with the ids in binary, and the text that they decode to.

    Both happen in one pass, so the ids go to Python and back only once.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    @F.pandas_udf("ids binary, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, bytes] = {}
        for texts in batches:
            for k in range(0, len(texts), SLICE):
                ids = model.value.encode(texts[k : k + SLICE], known)
                yield pd.DataFrame({"ids": ids, "decoded": [model.value.decode(i) for i in ids]})

    return docs.select(F.col(id_col).alias("id"), coded(text_col).alias("coded")).select("id", "coded.*")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add `text`, what the model's ids in column `ids` stand for; null ids give null."""
    model = encoded.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else model.value.decode(np.asarray(i, "<u4").tobytes()) for i in ids], dtype=object)

    return encoded.withColumn("text", text("ids"))


def default_model(folder: str | None = None) -> str:
    """Path of the 32k BPE model in `folder`, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded texts."""
    coded = encode_and_decode(read_table(spark, folder, "documents"), default_model(tokenizer_dir))
    return coded.select(
        F.col("id").alias("doc_id"),
        F.expr("length(ids) DIV 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
