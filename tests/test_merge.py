"""The merged order of a partitioned log, against a loop over each partition."""

from __future__ import annotations

import pytest
from table_folders import data_dir

from commitscope.plans import batch


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_order(spark, folder):
    rows = {(r.log_partition, r.log_offset): r for r in spark.read.parquet(f"{data_dir(folder)}/commit_partitions.parquet").collect()}
    latest, timed = {}, []
    for (part, offset), r in sorted(rows.items()):
        latest[part] = max(latest.get(part, r.logged_at), r.logged_at)
        timed.append((latest[part], part, offset))
    expected = [(i, p, o, rows[p, o].key, rows[p, o].value) for i, (_, p, o) in enumerate(sorted(timed))]
    for partitions in ("8", "3"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        assert sorted(map(tuple, batch.merge_log_partitions(spark, data_dir(folder)).collect())) == expected
    spark.conf.set("spark.sql.shuffle.partitions", "8")
