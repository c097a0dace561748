"""First-order state sequences: transition matrices, next-state and occupancy.

Transitions pair each visit with the entity's next visit.  A window per
entity would put a very active entity (possibly a third of all rows) in
one task, so each entity's history is cut into time chunks: the window
runs per (entity, chunk), and the pair that crosses a chunk boundary is
rebuilt from each chunk's first and last visit, a table with one row per
chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.relational import small_side
from orchard.session import cut_lineage


def _ordered(visits: DataFrame, entity: str, ts: str, order: list[str], state: str, chunk_seconds: int) -> DataFrame:
    clean = visits.where(F.col(entity).isNotNull() & F.col(ts).isNotNull() & F.col(state).isNotNull())
    return clean.select(
        F.col(entity).alias("entity"),
        F.col(state).alias("state"),
        F.struct(*[F.col(c) for c in order]).alias("_ord"),
        F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / F.lit(chunk_seconds * 1_000_000)).alias("_chunk"),
    )


def transitions(
    visits: DataFrame, entity: str, ts: str, order: list[str], state: str, chunk_seconds: int = 3600
) -> DataFrame:
    """(entity, src, dst) for every consecutive pair of visits of an entity."""
    v = _ordered(visits, entity, ts, order, state, chunk_seconds)
    w = Window.partitionBy("entity", "_chunk").orderBy("_ord")
    inner = v.select("entity", F.col("state").alias("src"), F.lead("state").over(w).alias("dst")).where(
        F.col("dst").isNotNull()
    )
    ends = v.groupBy("entity", "_chunk").agg(
        F.min_by("state", "_ord").alias("_first"), F.max_by("state", "_ord").alias("_last")
    )
    cw = Window.partitionBy("entity").orderBy("_chunk")
    across = ends.select("entity", F.col("_last").alias("src"), F.lead("_first").over(cw).alias("dst")).where(
        F.col("dst").isNotNull()
    )
    return inner.unionByName(across)


def transition_matrix(
    visits: DataFrame, entity: str, ts: str, order: list[str], state: str, chunk_seconds: int = 3600
) -> DataFrame:
    """(src, dst, transitions, p) with p = transitions / all transitions leaving src."""
    counts = transitions(visits, entity, ts, order, state, chunk_seconds).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    out_of = counts.groupBy("src").agg(F.sum("transitions").alias("_out"))
    return counts.join(out_of, "src").select(
        "src", "dst", "transitions", (F.col("transitions") / F.col("_out")).alias("p")
    )


def current_states(visits: DataFrame, entity: str, ts: str, order: list[str], state: str) -> DataFrame:
    """(entity, current_state): the state of each entity's last visit (partial aggregation)."""
    clean = visits.where(F.col(entity).isNotNull() & F.col(ts).isNotNull() & F.col(state).isNotNull())
    return clean.groupBy(F.col(entity).alias("entity")).agg(
        F.max_by(F.col(state), F.struct(*[F.col(c) for c in order])).alias("current_state")
    )


def next_state(current: DataFrame, matrix: DataFrame) -> DataFrame:
    """(entity, current_state, dst, p) for every non-zero next-state probability."""
    m = matrix.select(F.col("src").alias("current_state"), "dst", "p")
    return current.join(m, "current_state").select("entity", "current_state", "dst", "p").where(F.col("p") > 0)


def state_occupancy(current: DataFrame, matrix: DataFrame, steps: int = 5) -> DataFrame:
    """Expected entities per state after 0..steps further steps.

    Mass in a state without outgoing transitions stays there.  Each step is
    a join of two tables with one row per state (pair); the matrix and each
    step's mass are checkpointed to the shared checkpoint folder, so a step
    never recomputes the event scan and the lineage stays one step deep.
    """
    mass = cut_lineage(
        current.groupBy(F.col("current_state").alias("state")).agg(
            F.count(F.lit(1)).cast("double").alias("expected_entities")
        )
    )
    m = small_side(cut_lineage(matrix.select(F.col("src").alias("state"), "dst", "p")))
    sources = m.select("state").distinct()
    frames = [mass.withColumn("step", F.lit(0))]
    for k in range(1, steps + 1):
        moved = mass.join(m, "state").groupBy(F.col("dst").alias("state")).agg(
            F.sum(F.col("expected_entities") * F.col("p")).alias("expected_entities")
        )
        stuck = mass.join(sources, "state", "left_anti")
        mass = cut_lineage(
            moved.unionByName(stuck).groupBy("state").agg(F.sum("expected_entities").alias("expected_entities"))
        )
        frames.append(mass.withColumn("step", F.lit(k)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("expected_entities") != 0).select(
        F.col("step").cast("int").alias("step"), "state", "expected_entities"
    )
