"""State sequences of event logs: entity = user_id, state = event_type.

Visits are ordered by (ts, event_id, event_type); rows with a NULL user,
time or type are ignored, repeated rows are separate visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import sequences as sq
from orchard.sources.tables import read_table

ORDER = ["ts", "event_id", "event_type"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events").select("user_id", "ts", "event_id", "event_type")


def _matrix(events: DataFrame) -> DataFrame:
    return sq.transition_matrix(events, "user_id", "ts", ORDER, "event_type")


def shop_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-order transition probabilities between states, self-loops included."""
    return _matrix(_events(spark, data_dir))


def next_state_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-state probabilities of every entity given its latest state."""
    ev = _events(spark, data_dir)
    current = sq.current_states(ev, "user_id", "ts", ORDER, "event_type")
    return sq.next_state(current, _matrix(ev)).select(F.col("entity").alias("user_id"), "current_state", "dst", "p")


def state_occupancy(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """Expected number of entities per state after 0 to 5 further steps."""
    ev = _events(spark, data_dir)
    current = sq.current_states(ev, "user_id", "ts", ORDER, "event_type")
    return sq.state_occupancy(current, _matrix(ev), steps)


_VISITS = """(SELECT user_id, event_type, ts, event_id FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)"""

SHOP_TRANSITION_MATRIX_SQL = f"""
WITH t AS (SELECT event_type AS src,
             lead(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS dst FROM {_VISITS}),
c AS (SELECT src, dst, count(*) AS transitions FROM t WHERE dst IS NOT NULL GROUP BY 1, 2)
SELECT src, dst, transitions, transitions / sum(transitions) OVER (PARTITION BY src) AS p FROM c
"""

_CURRENT = f"""(SELECT user_id, event_type AS current_state FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC, event_type DESC) AS rn
  FROM {_VISITS}) WHERE rn = 1)"""

NEXT_STATE_PROBABILITIES_SQL = f"""
SELECT c.user_id, c.current_state, m.dst, m.p FROM {_CURRENT} c
JOIN ({SHOP_TRANSITION_MATRIX_SQL}) m ON m.src = c.current_state WHERE m.p > 0
"""


def _occupancy_sql(steps: int = 5) -> str:
    parts = [f"m AS ({SHOP_TRANSITION_MATRIX_SQL})", "srcs AS (SELECT DISTINCT src FROM m)",
             f"s0 AS (SELECT current_state AS state, CAST(count(*) AS DOUBLE) AS e FROM {_CURRENT} GROUP BY 1)"]
    for k in range(1, steps + 1):
        parts.append(
            f"""s{k} AS (SELECT state, sum(e) AS e FROM (
  SELECT m.dst AS state, s.e * m.p AS e FROM s{k-1} s JOIN m ON m.src = s.state
  UNION ALL SELECT s.state, s.e FROM s{k-1} s WHERE s.state NOT IN (SELECT src FROM srcs)) GROUP BY state)"""
        )
    body = " UNION ALL ".join(f"SELECT {k} AS step, state, e AS expected_entities FROM s{k}" for k in range(steps + 1))
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM ({body}) WHERE expected_entities <> 0"


STATE_OCCUPANCY_SQL = _occupancy_sql()
