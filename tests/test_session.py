"""Where intermediate data goes."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from orchard.operators.features import undersample
from orchard.session import scratch_root


def fake(master: str, checkpoint: str | None = None, warehouse: str = "file:/here/warehouse") -> SimpleNamespace:
    settings = {"spark.checkpoint.dir": checkpoint, "spark.sql.warehouse.dir": warehouse}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda k, *d: settings[k]), sparkContext=context)


def test_scratch_folder():
    assert scratch_root(fake("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    assert scratch_root(fake("local[2]")) == "file:/here/warehouse/_scratch"
    assert scratch_root(fake("yarn", warehouse="hdfs:///warehouse")) == "hdfs:///warehouse/_scratch"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(fake("spark://host:7077"))


def test_equal_hashes_are_ordered_by_id(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr("orchard.operators.features.hash_unit", lambda *_: F.lit(0.5))
    rows = spark.createDataFrame([(k, k % 3 == 0) for k in range(40)], "id int, label boolean")
    kept = [sorted(r.id for r in undersample(rows.repartition(n), "label", ["id"]).collect()) for n in (1, 7)]
    assert kept[0] == kept[1] and len(kept[0]) == 28
