"""The history stored by login and month."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from table_folders import data_dir

from commitscope.__main__ import main
from commitscope.operators import activity
from commitscope.operators import ingest as I
from commitscope.sources import batches, layout, tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(spark, tmp_path_factory, request):
    """The history in two batches, the second one written twice."""
    root = str(tmp_path_factory.mktemp("history"))
    history = tables.commit_history(spark, data_dir(request.param))
    early = F.coalesce(F.col("author_date") < F.lit("2024-01-20").cast("timestamp_ntz"), F.lit(True))
    layout.add_history(history.where(early), root, 0)
    for _ in range(2):
        layout.add_history(history.where(~early), root, 1)
    return data_dir(request.param), layout.open_history(spark, root)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_every_row_is_stored_once(spark, stored):
    folder, history = stored
    assert _rows(history.drop(layout.BUCKET, layout.MONTH)) == _rows(tables.commit_history(spark, folder))


@pytest.mark.parametrize("query", [I.recent_commits, I.request_outcomes, activity.account_profiles])
def test_answers_are_those_of_the_plain_history(spark, stored, query):
    folder, history = stored
    lines = tables.request_lines(spark, folder)
    assert _rows(query(lines, history)) == _rows(query(lines, tables.commit_history(spark, folder)))


def test_only_requested_buckets_are_read(spark, tmp_path):
    layout.add_history(tables.commit_history(spark, data_dir("sf0.001")), str(tmp_path))
    history = layout.open_history(spark, str(tmp_path))
    login = history.where("author_login is not null and author_date > '2024-01-25'").first().author_login
    lines = spark.createDataFrame([(1, json.dumps({"account": login.upper(), "interval": "1w"}))], "seq long, value string")
    read = I.reachable_history(I.account_cutoffs(lines), history)
    places = {(r.login_bucket, str(r.author_month)) for r in read.collect()}
    assert len({bucket for bucket, _ in places}) == 1 and {month for _, month in places} <= {"2024-01-01", "2024-02-01"}
    scan = next(line for line in read._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line)
    pruned = scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert layout.BUCKET in pruned and layout.MONTH in pruned
    assert I.recent_commits(lines, history).count() == read.where(F.lower("author_login") == login.lower()).count() > 0


def test_a_hot_login_is_split_over_files(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    history = tables.commit_history(spark, data_dir("sf0.001"))
    hot = spark.range(0, 40_000, 1, 8).select(
        F.sha1(F.col("id").cast("string")).alias("sha"), F.lit("bot").alias("author_login"), F.lit("2024-01-30").cast("timestamp_ntz").alias("author_date")
    )
    hot = history.limit(0).unionByName(hot, allowMissingColumns=True)
    spark.conf.set(size, "200k")
    try:
        layout.add_history(hot, str(tmp_path))
    finally:
        spark.conf.set(size, before)
    assert len(layout.open_history(spark, str(tmp_path)).inputFiles()) > 1


def test_no_batch_is_an_empty_history(spark, tmp_path):
    assert layout.open_history(spark, str(tmp_path / "none")).count() == 0


def test_commands(spark, tmp_path):
    main(["store", "--tables", data_dir("sf0.001"), "--history", f"{tmp_path}/history"])
    main(["ingest", "--tables", data_dir("sf0.001"), "--history", f"{tmp_path}/history", "--out", f"{tmp_path}/stored"])
    main(["ingest", "--tables", data_dir("sf0.001"), "--out", f"{tmp_path}/plain"])
    logs = [batches.read_batches(spark, f"{tmp_path}/{name}/commit_log", "key string, value string") for name in ("stored", "plain")]
    assert _rows(logs[0]) == _rows(logs[1]) != []
