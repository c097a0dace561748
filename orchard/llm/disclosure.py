"""Personal data and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment card and phone numbers.
Each distinct value is an entity to protect.  How much a word reveals of an
entity is their pointwise mutual information over the corpus: how much more
often they share a document than chance would have it.  Words that
reveal at least a given share of an entity's information content are marked in
all documents, also where the entity itself is missing, and `sanitise_text`
replaces all marked spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import stored
from orchard.sources.tables import read_table

# What personal data looks like, in the order in which equal positions are listed.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = [*PATTERNS, "term"]
TERM = re.compile(r"[^\W\d_]{3,}")
LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Share of an entity's information content from which a word is marked.
DISCLOSURE = 0.9
#: Words that a task counts before it sends them on.
BUFFERED_TERMS = 1_000_000
#: Bits of the filter that keeps most other words out of the search for revealing ones.
FILTER_BITS = 1 << 27


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.split(".")))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[re.Match[str]]:
    """The pattern's leftmost matches, tried only where an @ follows."""
    done = 0
    while (at := text.find("@", done)) >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = PATTERNS["email"].match(text, start) if start < at else None
        if match:
            yield match
        done = match.end() if match else at + 1


def find_personal_data(text: str | None) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every finding, by start and kind; positions count code points, the end is exclusive.

    Matches of a kind are leftmost and don't overlap; one that fails its check
    (number range, digit count, check digit) is dropped and not tried again.
    """
    text = text or ""
    found = [(0, m) for m in _emails(text)]
    if re.search("[0-9]", text):
        found += [(k, m) for k, kind in enumerate(PATTERNS) if k for m in PATTERNS[kind].finditer(text) if _holds(kind, m[0])]
    found.sort(key=lambda x: (x[1].start(), x[0]))
    return [(KINDS[k], m.start(), m.end(), m[0]) for k, m in found]


def _documents_with(bodies: DataFrame) -> DataFrame:
    """(term, term_docs): in how many documents each word occurs; tasks count before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for body in batch["body"]:
                seen.update({w.lower() for w in TERM.findall(body or "")})
            if len(seen) > BUFFERED_TERMS:
                yield pd.DataFrame(seen.items(), columns=["term", "n"])
                seen.clear()
        yield pd.DataFrame(seen.items(), columns=["term", "n"])

    return bodies.mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("term_docs"))


def revealing_terms(found: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """(term): the words that reveal an entity, for rows of (row_tag, body, spans).

    A word reveals an entity if their mutual information is at least
    `disclosure` times the entity's information content.  Both come from counts
    of documents over the whole corpus, so an entity of a single text is judged
    like any other.
    """
    n = float(max(1, found.count()))
    values = F.array_distinct(F.transform("spans", lambda x: x["value"]))
    holders = found.where(F.size("spans") > 0).select("row_tag", F.explode(values).alias("entity"))
    # Entities with the same documents reveal the same, so they count as one.
    entities = holders.groupBy("entity").agg(F.count("*").alias("entity_docs"), F.bit_xor(F.xxhash64("row_tag")).alias("held_by"))
    holders = stored(holders.join(entities.where(F.col("entity_docs") < n), "entity").select("row_tag", "entity_docs", "held_by").distinct(), "entities")

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([list({w.lower() for w in TERM.findall(b or "")}) for b in texts])

    spoken = found.where(F.size("spans") > 0).select("row_tag", F.explode(words("body")).alias("term"))
    met = holders.join(spoken, "row_tag").groupBy("held_by", "entity_docs", "term").agg(F.count("*").alias("both"))
    # log(n both / (entity_docs term_docs)) >= disclosure log(n / entity_docs), solved for term_docs.
    most = F.col("both") * F.pow(F.lit(n) / F.col("entity_docs"), F.lit(1 - disclosure))
    limits = met.groupBy("term").agg(F.max(most).alias("most_docs"))
    return limits.join(_documents_with(found.select("body")), "term").where("term_docs <= most_docs").select("term")


def _slot(term: str) -> int:
    """The word's bit in the filter; equals Spark's xxhash64 modulo FILTER_BITS."""
    return xxhash.xxh64_intdigest(term.encode("utf-8", "surrogatepass"), 42) % FILTER_BITS


def places_of_terms(found: DataFrame, terms: DataFrame) -> DataFrame:
    """(row_tag, terms): where the words of `terms` stand in the bodies of `found`.

    Tasks send on only words whose bit is set in a filter of fixed size; a join
    with the list then decides.
    """
    slot = F.pmod(F.xxhash64("term"), F.lit(FILTER_BITS)) + 1
    pieces = terms.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for piece, part in pieces.collect():
        bits[piece - 1] = np.frombuffer(part, np.uint8)
    shared = found.sparkSession.sparkContext.broadcast(bits.ravel())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spoken = [set(TERM.findall(b or "")) for b in batch["body"]]
            likely = {w for w in set().union(*spoken) if (at := _slot(w.lower())) >= 0 and shared.value[at >> 3] >> (at & 7) & 1}
            rows = [
                (tag, m[0].lower(), m.start(), m.end())
                for tag, body, words in zip(batch["row_tag"], batch["body"], spoken, strict=True) if not likely.isdisjoint(words)
                for m in TERM.finditer(body) if m[0] in likely
            ]
            yield pd.DataFrame(rows, columns=["row_tag", "term", "start", "end"])

    places = found.select("row_tag", "body").mapInPandas(search, "row_tag long, term string, start int, end int").join(terms, "term")
    return places.groupBy("row_tag").agg(F.collect_list(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")).alias("terms"))


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """One row per input row: row_tag, id, spans (kind, start, end, value) of personal data, and terms (start, kind, end).

    Null and empty texts have none.
    """

    @F.pandas_udf("array<struct<kind:int,start:int,end:int,value:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS.index(k), "start": a, "end": b, "value": v} for k, a, b, v in find_personal_data(t)] for t in texts])

    rows = docs.select(F.monotonically_increasing_id().alias("row_tag"), F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    found = stored(rows.withColumn("spans", spans("body")), "findings")
    terms = places_of_terms(found, stored(revealing_terms(found, disclosure), "revealing"))
    return found.drop("body").join(terms, "row_tag", "left").withColumn("terms", F.coalesce("terms", F.array()))


def sanitise_text(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """The text with every span (start, end, kind) generalised to its kind, as in `[email]`; overlaps count as one."""
    out, done = [], 0
    for start, end, kind in sorted(spans):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return None if text is None else "".join(out) + text[done:]


def _listed(spans: Column) -> Column:
    """kind:start:end by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def _count(spans: Column, kind: int) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def document_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, with counts by kind, a digest of the patterns' spans, and all spans."""
    found = find_disclosures(read_table(spark, folder, "documents"))
    base = F.transform("spans", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return found.select(
        F.col("id").alias("doc_id"),
        *[_count(F.col("spans"), k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.concat(base, F.col("terms"))).alias("spans"),
    )
