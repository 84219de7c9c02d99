"""A table kept current by batches: each key once, replays without effect, reads that stay as cheap."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.session import scratch_path
from marketlens.streaming.current_table import read_current, replace_rows


def rows(spark, values: dict):
    return spark.createDataFrame(list(values.items()), "k int, v string")


def current(spark, path):
    found = read_current(spark, path).collect()
    assert len({r["k"] for r in found}) == len(found)
    return {r["k"]: r["v"] for r in found}


def test_later_batches_replace_rows(spark):
    path = scratch_path(spark, "current")
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    expected = {}
    for batch, values in enumerate([{}, {1: "a", 2: "b", 3: None}, {2: "c", 9: "d"}, {}, {3: "e"}]):
        replace_rows(rows(spark, values), batch, path, ["k"], buckets=3)
        expected |= values
        if expected:
            assert current(spark, path) == expected
    # The last batch again, as after a failure between writing and the stream's own commit.
    replace_rows(rows(spark, {3: "e"}), 4, path, ["k"], buckets=3)
    assert current(spark, path) == expected


def test_files_read_do_not_grow_with_batches(spark):
    path = scratch_path(spark, "current")
    for batch in range(6):
        replace_rows(rows(spark, {i: str(batch) for i in range(batch, batch + 40)}), batch, path, ["k"], buckets=4)
    table = read_current(spark, path)
    assert table.select(F.input_file_name()).distinct().count() <= 4 and table.count() == 45
