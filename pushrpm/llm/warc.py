"""Web archives: writing pages as WARC records, and reading archives back.

Files are written and read by Spark's text source. For writing, the separator
between two lines is the one that ends a record. For reading, it is the start
of the line that opens one, up to the digit that tells WARC/1.0 from WARC/1.1. So
Spark splits large archives as it splits any text.

That separator may also stand inside a page. So what lies after each separator is
only a candidate for a record. Each names, by its length, the offset of its
successor. Only candidates that a chain of successors reaches from the start of
the file are records; the others are part of the record before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pushrpm.llm.storage import materialize
from pushrpm.session import scratch_path

MAGIC = "WARC/1."
VERSION = r"^[0-9]\r\n"
LINE, END = "\r\n", "\r\n\r\n"
MIN_REVISIT_BYTES = 100


def first_copies(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of each content of a page that an earlier page id already has."""
    sized = (pages.select("page_id", F.coalesce("html", F.lit("")).alias("html"))
             .filter(F.octet_length("html") >= min_bytes).select("page_id", F.sha2("html", 256).alias("digest")))
    firsts = (sized.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
              .filter("copies > 1").drop("copies"))
    return sized.join(firsts, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, path: str, crawled_at: str = "2025-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into WARC files under ``path``.

    A page whose content an earlier page has becomes a revisit record, which
    names that page instead of repeating the content. Shorter contents than
    ``min_revisit_bytes`` are always written out. A null page has empty
    content; line breaks in a URL are dropped, as they would end the header.
    Rows may repeat a page id, with the same content or another.
    """
    revisits = materialize(first_copies(pages, min_revisit_bytes), "revisits")
    html = F.coalesce("html", F.lit(""))
    is_revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit("HTTP/1.1 200 OK" + LINE + "Content-Type: text/html; charset=utf-8" + END),
                     F.when(is_revisit, "").otherwise(html))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))

    def record_id(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))

    record = F.concat(
        F.lit(MAGIC + "1" + LINE), line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))), line("WARC-Date", F.lit(crawled_at)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("WARC-Refers-To", record_id(F.col("refers_to"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(LINE), block)
    (pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"))
     .join(revisits, ["page_id", "digest"], "left").select(record.alias("value"))
     .write.option("lineSep", END).option("compression", compression).text(path))


def _content_length(header: Column) -> Column:
    """The length that a record's header states, or null."""
    stated = F.regexp_extract(F.concat(F.lit(LINE), header), r"(?i)\r\nContent-Length: *([0-9]{1,15})(?:\r|$)", 1)
    return F.when(stated != "", stated).cast("long")


def _candidates(chunks: DataFrame) -> DataFrame:
    """Where each candidate starts in its file and where its successor must start.

    The window runs over one file at a time and carries lengths, not content.
    What precedes a file's first separator gets a negative start and no
    successor. ``run`` numbers the stretches of candidates that follow each
    other without a gap.
    """
    magic = len(MAGIC)
    header = F.substring_index("value", END, 1)
    sized = chunks.select("file", "split", "row", F.octet_length("value").alias("bytes"),
                          F.octet_length(header).alias("header_bytes"), _content_length(header).alias("length"),
                          F.col("value").rlike(VERSION).alias("opens"))
    in_file = Window.partitionBy("file").orderBy("split", "row")
    start = F.sum(F.col("bytes") + magic).over(in_file) - F.col("bytes") - 2 * magic
    successor = F.when(F.col("opens") & (F.col("start") >= 0), F.col("start") + magic + F.col("header_bytes") + len(END)
                       + F.col("length") + len(END))
    linked = sized.withColumn("start", start).withColumn("successor", successor)
    gap = (~F.col("opens") | F.coalesce(F.lag("successor").over(in_file) != F.col("start"), F.lit(True))).cast("int")
    return (linked.withColumn("gap", gap).withColumn("run", F.sum("gap").over(in_file))
            .select("file", "row", "start", "successor", "run", "opens"))


def _reached_runs(candidates: DataFrame) -> DataFrame:
    """The runs that the chain from the start of their file enters, and the offset where it does.

    The last successor of a run may lie in the middle of a later run. Only such
    jumps between runs are followed, of which there are none unless pages hold
    separators. Each round doubles the length of the jumps, so n runs take
    about log2(n) rounds.
    """
    leaving = candidates.groupBy("file", "run").agg(F.max_by("successor", "start").alias("start"))
    targets = candidates.filter("opens").select("file", "start", F.col("run").alias("to_run"))
    jumps = materialize(leaving.join(targets, ["file", "start"]).withColumnRenamed("start", "entry"), "record-jumps")
    reached = candidates.filter("start = 0 AND opens").select("file", "run", F.col("start").alias("entry"))
    while not jumps.isEmpty():
        landed = (reached.select("file", "run").join(jumps, ["file", "run"])
                  .select("file", F.col("to_run").alias("run"), "entry"))
        reached = materialize(reached.unionByName(landed).distinct(), "reached-runs")
        onward = jumps.select("file", F.col("run").alias("to_run"), F.col("to_run").alias("last_run"),
                              F.col("entry").alias("last_entry"))
        jumps = materialize(jumps.join(onward, ["file", "to_run"]).select(
            "file", "run", F.col("last_run").alias("to_run"), F.col("last_entry").alias("entry")), "record-jumps")
    return reached


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The WARC/1.0 and 1.1 records of all archives under ``path``: ``file``, ``header`` and ``block`` (bytes).

    Text before a file's first record and behind a broken chain is left out.
    """
    chunks = materialize(
        spark.read.option("lineSep", MAGIC).text(path).select(
            "value", F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row")), "archive-chunks")
    candidates = materialize(_candidates(chunks), "record-candidates")
    in_file = Window.partitionBy("file").orderBy("start")
    is_record = F.coalesce(F.col("start") >= F.col("entry"), F.lit(False))
    owned = (candidates.join(_reached_runs(candidates), ["file", "run"], "left")
             .withColumn("owner", F.last(F.when(is_record, F.col("row")), ignorenulls=True).over(in_file))
             .withColumn("pieces", F.count("*").over(Window.partitionBy("file", "owner"))))
    # Most records are one chunk and stay where they are; only the pieces of the others are moved.
    pieces = materialize(owned.filter("owner IS NULL OR pieces > 1").select("row", "owner", "start"), "record-pieces")
    whole = chunks.join(pieces, "row", "left_anti").select("file", "value")
    parts = F.array_sort(F.collect_list(F.struct("start", "value")))
    joined = (chunks.join(pieces.filter("owner IS NOT NULL"), "row").groupBy("file", "owner")
              .agg(F.array_join(F.transform(parts, lambda part: part["value"]), MAGIC).alias("value"))
              .select("file", "value"))
    header = F.substring_index("value", END, 1)
    block = F.substring(F.col("value").cast("binary"), F.octet_length(header) + len(END) + 1,
                        _content_length(header).cast("int"))
    return whole.unionByName(joined).select(
        "file", F.regexp_replace(header, VERSION, "").alias("header"), block.alias("block"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of an archive that :func:`write_archive` wrote.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``
    (null for a revisit), and the length and SHA-256 of the full payload. The
    digest is computed from the bytes read; a revisit takes both from the
    record that it refers to and whose digest it states.
    """
    def field(name: str, pattern: str = r"([^\r]*)") -> Column:
        found = F.regexp_extract(F.concat(F.lit(LINE), F.col("header")), rf"\r\n{name}: {pattern}", 1)
        return F.when(found != "", found)

    http_bytes = F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)) + len(END)
    records = read_records(spark, path).select(
        field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("stated"),
        F.substring(F.col("block"), http_bytes + 1, F.octet_length("block")).alias("payload"))
    full = records.filter("record_type = 'response'").drop("stated").withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    sources = (full.select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("stated"), "payload_bytes",
                           "payload_digest").dropDuplicates(["refers_to", "stated"]))
    revisits = (records.filter("record_type = 'revisit'").withColumn("payload", F.lit(None).cast("binary"))
                .join(sources, ["refers_to", "stated"], "left").drop("stated"))
    return full.unionByName(revisits)
