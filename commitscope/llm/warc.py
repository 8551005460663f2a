"""Web archives: pages written as WARC files, and read back in parallel.

An archive has no index, and a payload may hold text that looks like the start of a
record.  Reading cuts the files at every such mark and trusts a mark only if the
chain of record lengths from the start of its file leads there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitscope.llm.common import stored

VERSION = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
PAGE_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Equal payloads from this many bytes on are stored once.
LEAST_SHARED = 100


def write_archive(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED) -> None:
    """Write one WARC record for each row (page_id, url, html) to the new folder ``path``.

    Each of Spark's tasks writes one archive, whose records follow each other as the
    format demands.  Of equal payloads of ``least_shared`` bytes or more, that with the
    smallest page_id is a response, and so are rows that repeat it; the others are
    revisits that refer to it and hold no payload.  Null html is an empty payload; a
    null page_id or url is left out of the record.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    shared = (
        rows.where(F.col("size") >= least_shared).groupBy("digest")
        .agg(F.count("*").alias("n"), F.min("page_id").alias("first")).where("n > 1").select(F.col("digest").alias("shared"), "first")
    )
    rows = rows.join(stored(shared, "shared-payloads"), (F.col("digest") == F.col("shared")) & (F.col("size") >= least_shared), "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.col("page_id").isNull() & F.col("first").isNotNull())

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    # Line ends would end the header.
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"))

    def page(number: str) -> Column:
        return F.concat(F.lit(f"<{PAGE_ID}"), F.col(number).cast("string"), F.lit(">"))

    header = F.concat_ws(
        "\r\n",
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.coalesce(page("page_id"), F.lit(f"<{PAGE_ID}>"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat_ws("\r\n", field("WARC-Profile", F.lit(SAME_PAYLOAD)), field("WARC-Refers-To", page("first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block)),
    )
    rows.select(F.concat(F.lit(VERSION), header, F.lit(BREAK), block)).write.option("lineSep", BREAK).text(path)


def _described(parts: DataFrame) -> DataFrame:
    """Adds what the ``content`` of a record, all that follows its mark, says of itself.

    ``reach`` is the length that its header gives it, ``skipped`` that of all headers,
    and ``block_payload`` that of what follows them.  Of a revisit, payload_bytes and
    payload_digest are those of the payload that it refers to.
    """

    def field(name: str, value: str = r"[^\r\n]*") -> Column:
        found = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*({value})", 1)
        return F.when(found != "", found)

    parts = parts.withColumn("header", F.substring_index("content", BREAK, 1))
    parts = parts.withColumns({"http": F.substring_index(F.substring_index("content", BREAK, 2), BREAK, -1), "length": field("Content-Length", r"\d+").try_cast("long")})
    skipped = F.octet_length("header") + F.octet_length("http") + 2 * len(BREAK)
    size = F.octet_length("header") + len(BREAK) + F.col("length") - skipped
    named = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "url": "WARC-Target-URI", "refers_to": "WARC-Refers-To"}
    parts = parts.withColumns({column: field(name) for column, name in named.items()})
    revisit = F.col("record_type") == "revisit"
    parts = parts.withColumns({"skipped": skipped, "block_payload": size})
    return parts.withColumns({
        "reach": F.octet_length("header") + 2 * len(BREAK) + F.col("length"),
        "payload_bytes": F.when(revisit, F.regexp_extract("http", r"(?im)^Content-Length:[ \t]*(\d+)", 1).try_cast("long")).otherwise(F.col("block_payload")),
        "payload_digest": F.when(revisit, F.regexp_extract("header", r"(?im)^WARC-Payload-Digest:[ \t]*sha256:(\w+)", 1)).otherwise(F.sha2(_payload(), 256)),
    }).drop("header", "http", "length")


def _payload() -> Column:
    """The bytes of ``content`` that follow the headers of the record and of HTTP."""
    return F.substring(F.col("content").cast("binary"), F.col("skipped") + 1, F.col("block_payload").cast("int"))


def parts_of_archives(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every mark that could start a record, stored with what each part says of itself.

    ``span`` and ``at`` give a part's place: its stretch of the file, as Spark split it,
    and its order there.  ``whole`` tells that its length is that of one record.
    """
    cut = spark.read.text(path, lineSep=VERSION).select(
        F.col("value").alias("content"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("span"), F.monotonically_increasing_id().alias("at")
    )
    size = F.octet_length("content").cast("long")
    return stored(_described(cut).withColumns({"size": size, "whole": F.coalesce(F.col("reach") == size, F.lit(False))}), "archive-parts", compression="zstd")


def placed(parts: DataFrame) -> DataFrame:
    """(file, span, at, start, stop, next, run, whole): where each part lies in its file, and where its record ends.

    ``run`` counts the parts before that aren't whole records.  Inside a run each
    record is followed by the next part, so only its last part leads elsewhere.
    """
    mark = len(VERSION)
    small = parts.select("file", "span", "at", "size", "reach", "whole")
    # Both counts run within a stretch, then carry over from the stretches before.
    totals = small.groupBy("file", "span").agg(F.sum(F.col("size") + mark).alias("bytes"), F.count_if(~F.col("whole")).alias("breaks"))
    earlier = Window.partitionBy("file").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file", "span", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("bytes", "breaks")))
    before = Window.partitionBy("file", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # A part starts at its mark; what precedes a file's first mark has none.
    start = F.col("bytes") + F.coalesce(F.sum(F.col("size") + mark).over(before), F.lit(0)) - mark
    run = F.col("breaks") + F.coalesce(F.sum((~F.col("whole")).cast("long")).over(before), F.lit(0))
    return small.join(bases, ["file", "span"]).withColumns({"start": start, "run": run}).select(
        "file", "span", "at", "start", (F.col("start") + mark + F.col("size")).alias("stop"), (F.col("start") + mark + F.col("reach")).alias("next"), "run", "whole"
    )


def jumps(places: DataFrame) -> DataFrame:
    """(file, run, start, to, entry): where each run's last part leads, as the run entered and the place there.

    A record that ends with its file leads to a run after the last one.
    """
    ends = places.groupBy("file").agg(F.max("stop").alias("entry"), (F.max("run") + 1).alias("to"))
    entries = places.select("file", F.col("start").alias("entry"), F.col("run").alias("to")).unionByName(ends)
    return places.where("not whole and start >= 0").select("file", "run", "start", F.col("next").alias("entry")).join(entries, ["file", "entry"])


def reachable_runs(places: DataFrame, leads: DataFrame) -> DataFrame:
    """(file, run, entry): the runs that the chain from the start of each file enters, and where.

    Pointer jumping: each round doubles the length of all jumps, so a chain over n
    runs takes about log2(n) rounds.
    """
    far = leads.select("file", "run", "to", "entry")
    reached = places.where("start = 0").select("file", "run", F.col("start").alias("entry"))
    while not far.isEmpty():
        onward = reached.select("file", "run").join(far, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = stored(reached.union(onward), "reached")
        further = far.select("file", F.col("run").alias("to"), F.col("to").alias("last"), F.col("entry").alias("last_entry"))
        far = stored(far.join(further, ["file", "to"]).select("file", "run", F.col("last").alias("to"), F.col("last_entry").alias("entry")), "jumps")
    return reached


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder.

    Columns: page_id, url, record_type, refers_to (the page_id whose payload a revisit
    shares), payload_bytes, payload_digest (SHA-256 as hex digits) and payload (bytes,
    null for revisits).  Marks inside payloads start no record.  Where a record is cut
    short or its length is wrong, the rest of its file is left out.
    """
    parts = parts_of_archives(spark, path)
    places = stored(placed(parts), "places")
    leads = stored(jumps(places), "jumps")
    runs = stored(reachable_runs(places, leads), "reachable-runs")
    place = ["file", "span", "at"]
    reached = places.join(runs, ["file", "run"]).where(F.col("start") >= F.col("entry"))
    whole = parts.join(reached.where("whole").select(*place), place, "left_semi")

    # Records with marks inside are put together from their parts.
    broken = leads.join(runs.select("file", "run"), ["file", "run"], "left_semi")
    inside = broken.select("file", F.col("start").alias("record"), F.col("entry").alias("end"), F.explode(F.sequence("run", "to")).alias("run"))
    members = places.join(inside, ["file", "run"]).where((F.col("start") >= F.col("record")) & (F.col("start") < F.col("end")))
    members = stored(members.select(*place, "start", "record"), "parts-of-records")
    pieces = F.array_sort(F.collect_list(F.struct("start", "content")))["content"]
    mended = members.join(parts.select(*place, "content"), place).groupBy("file", "record").agg(F.array_join(pieces, VERSION).alias("content"))

    # What a caller leaves out, such as the payload, is not read again.
    columns = ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", F.when(F.col("record_type") != "revisit", _payload()).alias("payload")]
    found = whole.select(*columns).unionByName(_described(mended).select(*columns))

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, rf"<{PAGE_ID}(-?\d+)>", 1).try_cast("long")

    return found.select(page("record_id").alias("page_id"), "url", "record_type", page("refers_to").alias("refers_to"), "payload_bytes", "payload_digest", "payload")
