"""Lines paired by position over files that are cut at different places."""

from __future__ import annotations

import pytest

from orchard.operators.positions import attach_predictions


def _files(folder, lines, cuts):
    folder.mkdir()
    for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(lines)])):
        (folder / f"part-{k:03d}.csv").write_text("".join(f"{x}\n" for x in lines[a:b]))
    return str(folder)


def test_lines_are_paired_by_position(spark, tmp_path):
    n = 5000
    rows = _files(tmp_path / "rows", [f"{k},r{k}" for k in range(n)], [7, 7, 2000])
    numbers = _files(tmp_path / "numbers", [k / 2 for k in range(n)], [1, 900, 4999])
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)  # several tasks per file
    try:
        found = attach_predictions(spark.read.schema("id long, name string").csv(rows), numbers).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, found)) == [(k + 1, k, f"r{k}", k / 2) for k in range(n)]


def test_different_numbers_of_lines_fail(spark, tmp_path):
    rows, numbers = _files(tmp_path / "rows", ["1", "2"], []), _files(tmp_path / "numbers", ["1", "2", "3"], [1])
    with pytest.raises(ValueError, match="2 and 3 lines"):
        attach_predictions(spark.read.schema("id long").csv(rows), numbers)
