"""Mix sources to target weights: capped water-filling and seeded repetitions.

The mix holds a given multiple of all words.  Each source asks for its share
by weight, but never for more than `max_epochs` times its own words; what
capped sources leave over is shared among the others by weight, until no
source is above its cap.  A source's target is then met by whole repetitions
of all its documents and, for the rest, by one more repetition of documents in
a seeded random order.  Documents stay whole: the one that would cross the
target is taken if that comes nearer to the target than leaving it out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.session import stored
from orchard.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose order is settled in one window; larger sources get more of these groups.
GROUP_DOCS = 2000


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, ordered by code point with null last, the weights in turn."""
    ordered = stored(
        sources.orderBy(F.col("source").asc_nulls_last()).withColumn("place", F.monotonically_increasing_id()), "sources"
    )
    # The place holds the number of the partition above 33 bits and the row within it below.
    part = F.shiftright("place", 33)
    before = (
        ordered.groupBy(part.alias("part"))
        .count()
        .withColumn("before", F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    )
    rank = F.coalesce("before", F.lit(0)) + F.col("place") - F.shiftleft("part", 33)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        ordered.withColumn("part", part)
        .join(before.select("part", "before"), "part")
        .withColumn("weight", F.get(cycle, (rank % len(weights)).cast("int")))
        .drop("part", "place", "before")
    )


def fill_targets(sources: DataFrame, multiple: float, max_epochs: float) -> DataFrame:
    """Add `target` to rows of (source, source_size, weight): weight x level, at most max_epochs x source_size.

    The level is raised until the targets add up to `multiple` times all sizes.
    Each round is one aggregation: sources whose cap lies below the level are
    clamped, and the rest is shared anew.  If all are clamped, they stay there.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    goal = sources.agg(F.sum("source_size")).first()[0] or 0
    goal, level, clamped = multiple * goal, 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        count, held, open_weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if count == clamped or not open_weight:
            return sources.withColumn("target", F.least(cap, F.lit(math.inf if not open_weight else level) * F.col("weight")))
        clamped, level = count, (goal - (held or 0)) / open_weight


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    multiple: float = 1.5,
    max_epochs: float = 2,
    seed: int = 42,
) -> DataFrame:
    """One row per input row: row_tag, id, size, source_size, target, taken.

    `taken` counts the words that the mix takes of a document, repeats
    included.  Sources take `weights` in turn, by code point, null last.  Null
    and empty texts have size 0 and nothing taken.  The seeded order depends on
    id, text and source only, so reruns agree; rows equal in all of them are
    interchangeable.
    """
    row_tag = F.monotonically_increasing_id()
    return _mix(_sized(docs, row_tag, F.col(id_col), F.col(text_col), F.col(source_col), seed), weights, multiple, max_epochs)


def _sized(docs: DataFrame, row_tag: Column, doc_id: Column, text: Column, source: Column, seed: int) -> DataFrame:
    return docs.select(
        row_tag.alias("row_tag"),
        doc_id.alias("id"),
        source.alias("source"),
        count_words(text).alias("size"),
        F.xxhash64(F.lit(seed), doc_id, text, source).alias("draw"),
    )


def _mix(rows: DataFrame, weights: tuple[float, ...], multiple: float, max_epochs: float) -> DataFrame:
    rows = stored(rows, "sizes")
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    per_source = fill_targets(stored(cyclic_weights(per_source, weights), "weights"), multiple, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    plan = per_source.select(
        F.col("source").alias("of"), "source_size", "target", whole.alias("whole"),
        (F.round("target").cast("long") - whole * F.col("source_size")).alias("rest"),
        F.ceil(F.col("docs") / GROUP_DOCS).alias("groups"),
    )
    dealt = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("group", F.pmod("draw", "groups"))
    sums = dealt.groupBy("of", "group").agg(F.sum("size").alias("group_size"))
    earlier = Window.partitionBy("of").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("of").alias("s"), F.col("group").alias("g"), F.coalesce(F.sum("group_size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("of", "group").orderBy("draw", "row_tag").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    extra = F.when(2 * (F.col("rest") - ahead) > F.col("size"), F.col("size")).otherwise(0)
    return dealt.join(sums, F.col("of").eqNullSafe(F.col("s")) & (F.col("group") == F.col("g"))).select(
        "row_tag", "id", "size", "source_size", "target", (F.col("whole") * F.col("size") + extra).cast("long").alias("taken")
    )


def write_out_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    multiple: float = 1.5,
    max_epochs: float = 2,
    seed: int = 42,
) -> DataFrame:
    """The mixed corpus with the columns of `docs`: each document as often as `mix_sources` takes it.

    Texts stay whole; a document of which nothing is taken is left out.
    """
    held = stored(docs.select(F.monotonically_increasing_id().alias("row_tag"), F.struct("*").alias("doc")), "numbered")
    doc = F.col("doc")
    rows = _sized(held, F.col("row_tag"), doc[id_col], doc[text_col], doc[source_col], seed)
    plan = _mix(rows, weights, multiple, max_epochs).where("taken > 0").select("row_tag", "size", "taken")
    copies = F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int"))
    return held.join(plan, "row_tag").withColumn("copy", F.explode(copies)).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with sources weighing 5, 2, 1 in turn."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
