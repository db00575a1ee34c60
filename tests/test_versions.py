"""Stored tables whose parts are replaced whole."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from wattcast.sources import versions as V


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "sector string, n long")


def _read(spark, folder, table="full", parts=None):
    return sorted(tuple(r) for r in V.read_parts(spark, folder, "D", table, "sector", parts).collect())


def test_a_part_is_replaced_whole_and_others_stay(spark, tmp_path):
    folder = str(tmp_path)
    V.replace_parts(spark, folder, "D", {"full": _rows(spark, ("a b", 1), ("a b", 2), ("x", 3)), "reduced": _rows(spark, ("a b", 9))}, "sector")
    V.replace_parts(spark, folder, "M", {"full": _rows(spark, ("x", 100))}, "sector")
    V.replace_parts(spark, folder, "D", {"full": _rows(spark, ("a b", 5)), "reduced": _rows(spark, ("a b", 8))}, "sector")
    assert _read(spark, folder) == [("a b", 5), ("x", 3)]
    assert _read(spark, folder, "reduced") == [("a b", 8)]
    assert _read(spark, folder, parts=["x"]) == [("x", 3)]
    assert _read(spark, folder, parts=["none"]) == []
    V.replace_parts(spark, folder, "D", {"full": _rows(spark, ("x", 4)).limit(0), "reduced": _rows(spark, ("x", 4)).limit(0)}, "sector", ["x"])
    assert _read(spark, folder) == [("a b", 5)]


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_a_stop_before_any_write_leaves_everything_as_it_was(spark, tmp_path, monkeypatch, stop_at):
    folder = str(tmp_path)
    V.replace_parts(spark, folder, "D", {"full": _rows(spark, ("a", 1), ("b", 2)), "reduced": _rows(spark, ("a", 1))}, "sector")
    change = {"full": _rows(spark, ("a", 7)), "reduced": _rows(spark, ("a", 7))}
    write, seen = DataFrameWriter.parquet, []

    def stopped(self, target, *args, **kwargs):
        seen.append(target)
        if len(seen) == stop_at:
            raise RuntimeError("stopped")
        return write(self, target, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    with pytest.raises(RuntimeError):
        V.replace_parts(spark, folder, "D", change, "sector")
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    assert (_read(spark, folder), _read(spark, folder, "reduced")) == ([("a", 1), ("b", 2)], [("a", 1)])
    V.replace_parts(spark, folder, "D", change, "sector")
    assert (_read(spark, folder), _read(spark, folder, "reduced")) == ([("a", 7), ("b", 2)], [("a", 7)])


def test_reading_what_was_never_stored(spark, tmp_path):
    with pytest.raises(ValueError, match="nothing is stored"):
        V.read_parts(spark, str(tmp_path), "D", "full", "sector")
