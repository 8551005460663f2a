"""commitscope: commit-activity analytics on Apache Spark.

Account requests (a login plus a lookback such as ``3d``) are answered from a
commit-history table; the answers travel as JSON records on a commit log; four
metrics are kept over that log: total commits, total committers, commits per
language and the top five committers.  Everything is expressed with Spark
DataFrames so it runs the same on a laptop and on a large cluster:

* ``functions``  column expressions: strict JSON codecs, lookback intervals,
  time-zone conversion, metric text lines.
* ``sources``    readers and writers for the request log, the commit log, the
  commit history, the metric logs and the metrics folder.
* ``operators``  DataFrame -> DataFrame building blocks (decode, dedup, counts,
  ranking, running values, the request/history join).
* ``plans``      whole batch jobs over a folder of tables.
* ``streaming``  the same jobs as checkpointed Structured Streaming queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
