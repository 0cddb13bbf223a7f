r"""Web archives: write pages as WARC records, and read any WARC files back in parallel.

Spark's text writer makes the files: a record is a row, and the blank lines that end it are the
line separator. Of pages with equal payloads of ``REVISIT_BYTES`` or more, one is stored whole and
the others refer to it.

To read large files in parallel, Spark splits them at the mark that opens a record. Pages may hold
that mark as well, so a piece is only a candidate. Each candidate's header says where its successor
should start. Candidates that follow each other without a gap form chains, and pointer jumping from
the start of each file tells which chains are really reached; whatever else looks like a record is
part of a payload and is put back there. A file whose records do not lead to its end is damaged and
raises an error.

Only light columns are sorted, per file. A record must fit in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.llm.storage import new_folder, saved

MARK = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
REVISIT_BYTES = 100
ID_PREFIX = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """The records of a file do not lead from its start to its end."""


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(**fields: Column) -> Column:
    """Header lines; a null field is left out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value, F.lit("\r\n")) for name, value in fields.items()]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def with_first_copies(pages: DataFrame, payload: str = "html") -> DataFrame:
    """``pages`` with payload (never null), digest, and first_id: the page that a revisit refers to.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the smallest page_id is
    stored and has no first_id (null ids come last, and are all stored if there are no others).
    Rows that share page_id and payload are all treated alike. Only digests and ids are grouped.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select("page_id", "url", text.alias("payload"), F.sha2(text, 256).alias("digest"))
    long = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    firsts = long.groupBy(F.col("digest").alias("__digest")).agg(
        F.min("page_id").alias("__first"), F.count("*").alias("__copies")
    )
    # Written first, so that the planner knows its size and moves the payloads only if it must.
    repeated = saved(firsts.where("__copies > 1"), "copies")
    joined = rows.join(repeated, F.col("digest") == F.col("__digest"), "left")
    later = F.col("__first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("__first"))
    return joined.select(*rows.columns, F.when(later, F.col("__first")).alias("first_id"))


def write_archives(pages: DataFrame, path: str, payload: str = "html", written: dt.datetime | None = None) -> None:
    """Write a WARC file per task to the new folder ``path``, one record per row of ``pages``.

    Needs page_id and url. Null payloads are empty; line breaks in a url are escaped.
    """
    rows = with_first_copies(pages, payload)
    whole = F.col("first_id").isNull()
    size = F.octet_length("payload").cast("string")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(whole, F.col("payload")).otherwise(""))
    header = _header(
        WARC_Type=F.when(whole, "response").otherwise("revisit"),
        WARC_Record_ID=_record_id(F.col("page_id")),
        WARC_Date=F.lit(f"{written or dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"),
        WARC_Target_URI=F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        WARC_Refers_To=F.when(~whole, _record_id(F.col("first_id"))),
        WARC_Profile=F.when(~whole, _PROFILE),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=F.octet_length("block").cast("string"),
    )
    records = rows.withColumn("block", block).select(F.concat(F.lit(MARK), header, F.lit("\r\n"), "block"))
    records.write.option("lineSep", RECORD_END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between two marks: file, place (an order within the file), body, and its sizes.

    ``claimed`` is how long the record is by its header, null if the piece has none.
    """
    header = F.substring_index("value", RECORD_END, 1)
    length = F.regexp_extract(header, r"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$", 1)
    has_end = F.octet_length(header) < F.octet_length("value")
    return spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        F.col("value").alias("body"),
        (F.octet_length("value") + len(MARK)).cast("long").alias("size"),
        F.when(
            has_end & (length != ""),
            len(MARK) + F.octet_length(header) + length.try_cast("long") + 2 * len(RECORD_END),
        ).alias("claimed"),
    )


def _chains(pieces: DataFrame) -> DataFrame:
    """file, place, at (where the candidate starts), next (its successor) and chain.

    Candidates belong to one chain as long as each one's successor is the next candidate.
    """
    order = Window.partitionBy("file").orderBy("place")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The first piece is the nothing before the first mark; the last has no mark after it.
    placed = pieces.select("file", "place", "size", "claimed", (before - len(MARK)).alias("at"))
    linked = placed.withColumn("next", F.col("at") + F.col("claimed"))
    starts = ~F.lag("next").over(order).eqNullSafe(F.col("at"))
    return linked.withColumn("chain", F.sum(starts.cast("long")).over(order))


def _reached(links: DataFrame) -> DataFrame:
    """file, chain and entry: the chains that the first record of each file leads to.

    Each round doubles the number of jumps between chains, so the rounds grow with the logarithm
    of the number of chains in a file.
    """
    exits = links.groupBy("file", "chain").agg(F.max_by("next", "place").alias("exit"))
    targets = links.where("at >= 0").select("file", F.col("at").alias("exit"), F.col("chain").alias("to"))
    jumps = saved(exits.join(targets, ["file", "exit"]).select("file", "chain", "to", F.col("exit").alias("entry")), "jumps")
    reached = saved(links.where("at = 0").select("file", "chain", F.col("at").alias("entry")), "reached")
    while True:
        further = saved(reached.select("file", "chain").join(jumps, ["file", "chain"]).select("file", F.col("to").alias("chain"), "entry"), "reached")
        if further.isEmpty():
            return reached
        reached = reached.unionByName(further)
        onward = jumps.select("file", F.col("chain").alias("to"), F.col("to").alias("__to"), F.col("entry").alias("__entry"))
        jumps = saved(jumps.join(onward, ["file", "to"]).select("file", "chain", F.col("__to").alias("to"), F.col("__entry").alias("entry")), "jumps")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under ``path``: file, header and block (binary)."""
    pieces = saved(_pieces(spark, path), "pieces")
    links = saved(_chains(pieces), "links")
    order = Window.partitionBy("file").orderBy("place")
    known = links.join(_reached(links), ["file", "chain"], "left")
    real = F.coalesce(F.col("at") >= F.col("entry"), F.lit(False))
    owned = known.withColumn("record", F.last(F.when(real, F.struct("at", "next")), ignorenulls=True).over(order))
    ends = owned.groupBy("file").agg(F.max("record.next").alias("next"), F.max(F.col("at") + F.col("size")).alias("end"))
    damaged = ends.where("next is null or next <> end").select("file").limit(5).collect()
    if damaged:
        raise DamagedArchive(f"no chain of records leads to the end of {[r.file for r in damaged]}")
    # Pieces that are not a whole record by themselves; there are few unless pages quote archives.
    parts = owned.where((F.col("at") >= 0) & (~real | (F.col("at") + F.col("size") != F.col("next"))))
    parts = saved(parts.select("place", F.col("record.at").alias("at")), "parts")
    whole = pieces.where(F.octet_length("body") > 0).join(parts.select("place"), "place", "left_anti")
    joined = pieces.join(parts, "place").groupBy("file", "at").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "body"))), lambda p: p["body"]), MARK).alias("body")
    )
    cut = F.octet_length(F.substring_index("body", RECORD_END, 1))
    content = F.col("body").cast("binary")
    return whole.select("file", "body").unionByName(joined.select("file", "body")).select(
        "file",
        F.substring_index("body", RECORD_END, 1).alias("header"),
        F.substring(content, cut + len(RECORD_END) + 1, F.octet_length("body") - cut - 2 * len(RECORD_END)).alias("block"),
    )


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def _page_id(name: str) -> Column:
    return F.regexp_extract(_field(name), rf"^<{ID_PREFIX}(-?\d+)>$", 1).try_cast("long")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages that `write_archives` stored under ``path``.

    Columns: page_id, url, record_type, payload (binary, null for revisits), payload_bytes and
    payload_digest of the full payload, and refers_to, the page that holds the payload of a revisit.
    """
    http = F.substring_index(F.decode("block", "ISO-8859-1"), RECORD_END, 1)
    rows = read_records(spark, path).withColumns({"__http": http, "record_type": _field("WARC-Type")})
    rows = rows.withColumn(
        "payload",
        F.when(
            F.col("record_type") == "response",
            F.substring("block", F.length("__http") + len(RECORD_END) + 1, F.octet_length("block")),
        ),
    )
    declared = F.regexp_extract("__http", r"(?im)^Content-Length:[ \t]*(\d+)", 1).try_cast("long")
    return rows.select(
        _page_id("WARC-Record-ID").alias("page_id"),
        _field("WARC-Target-URI").alias("url"),
        "record_type",
        "payload",
        F.coalesce(F.octet_length("payload").cast("long"), declared).alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace(_field("WARC-Payload-Digest"), "^sha256:", "")).alias(
            "payload_digest"
        ),
        _page_id("WARC-Refers-To").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC files in the shared folder and read them back."""
    path = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return read_pages(spark, path).drop("url", "payload")
