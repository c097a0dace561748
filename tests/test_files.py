"""CSV files whose column types nobody declared."""

from __future__ import annotations

from orchard.sources.files import csv_without_types


def test_types_come_from_all_values(spark, tmp_path):
    lines = [
        "a,b,c,d,e,f,g,h,i,j",
        '1,1.5,true,007,99999999999999999999,,x,-0,NaN," 1"',
        '-3,2,FALSE,1,5,"","a ""quoted"", text",12,1e5,2',
        '9223372036854775807,,,2,7,,"two\nlines",,-Infinity,3',
    ]
    (tmp_path / "t.csv").write_text("\n".join(lines) + "\n")
    rows, columns = csv_without_types(spark, str(tmp_path))
    assert [c[1] for c in columns] == ["long", "double", "boolean", "string", "double", "string", "string", "long", "double", "string"]
    assert [c[2:] for c in columns] == [(3, 0), (2, 1), (2, 1), (3, 0), (3, 0), (0, 3), (3, 0), (2, 1), (3, 0), (3, 0)]
    assert [r.g for r in rows.collect()] == ["x", 'a "quoted", text', "two\nlines"] and [r.d for r in rows.collect()] == ["007", "1", "2"]
    assert rows.agg({"a": "max"}).first()[0] == 9223372036854775807
