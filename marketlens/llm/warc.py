"""WARC archives as chunked record tables, written and read by Spark's own text files.

A payload is a run of rows with a record id and a chunk number.  Each chunk is a
record segment in the archive, so no task holds more than a chunk of an oversized record, and
files can be split anywhere between segments.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlens.llm.common import staged

_LINE, _BLANK, _VERSION = "\r\n", "\r\n\r\n", "WARC/1.1"
#: Header that tells the segments of records apart whose pages have the same id, or none.
_RECORD_NUMBER = "Record-Number"
#: Where a payload would look like the start of a record: it is cut there, between two segments.
_LOOKALIKE = r"(?<=(?:\A|\A\r\n|\r\n\r\n)WARC)(?=/1\.1(?:\r\n|\z))"


def chunked(payload: Column, chunk_chars: int) -> Column:
    """A text as an array of chunks of up to ``chunk_chars`` characters; one empty chunk for an empty text."""
    starts = F.sequence(F.lit(0), F.greatest(F.length(payload) - 1, F.lit(0)), F.lit(chunk_chars))
    pieces = F.when(F.length(payload) <= chunk_chars, F.array(payload)).otherwise(
        F.transform(starts, lambda at: F.substring(payload, at + 1, F.lit(chunk_chars)))
    )
    cut = F.flatten(F.transform(pieces, lambda piece: F.split(piece, _LOOKALIKE)))
    return F.when(F.contains(payload, F.lit(_VERSION)), cut).otherwise(pieces)


def find_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Pages whose payload another page already has: ``page_id``, ``digest``, and the page it ``refers_to``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest ``page_id`` is the original.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = staged(
        pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest")), "payload-digests"
    )
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(staged(originals.drop("n"), "repeated-payloads"), "digest").where("page_id < refers_to").distinct()


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, chunk_chars: int = 1 << 20, least_bytes: int = 1000) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to WARC files in the folder ``path``.

    A payload that another page holds is written as a revisit of that page, without its content.
    Null html is an empty payload.  Oversized payloads become continuation segments.  Repeated rows and
    pages without an id are records of their own.
    """
    revisits = staged(find_revisits(pages, least_bytes), "revisits").alias("r")
    payload = F.coalesce("p.html", F.lit(""))
    joined = pages.alias("p").join(
        revisits, (F.col("p.page_id") == F.col("r.page_id")) & (F.sha1(payload) == F.col("r.digest")), "left"
    )
    revisit = F.col("refers_to").isNotNull()
    records = joined.select(
        F.col("p.page_id"), "refers_to", revisit.alias("revisit"), F.monotonically_increasing_id().alias("record_no"),
        F.regexp_replace(F.coalesce("p.url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        F.octet_length(payload).alias("n_bytes"), F.sha1(payload).alias("digest"),
        F.when(revisit, F.array(F.lit(""))).otherwise(chunked(payload, chunk_chars)).alias("chunks"),
    )
    rows = records.select("*", F.size("chunks").alias("n_chunks"), F.posexplode("chunks").alias("chunk_no", "data"))
    first, parted = F.col("chunk_no") == 0, F.col("n_chunks") > 1
    http = F.when(first, F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.col("n_bytes").cast("string")), F.lit(_LINE),
    )).otherwise(F.lit(""))
    empty, number = F.lit(""), (F.col("chunk_no") + 1).cast("string")
    kind = F.when(~first, F.lit("continuation")).when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))
    own_uri = F.when(first, _record_uri(F.col("page_id"))).otherwise(F.concat(F.lit("<urn:segment:"), F.expr("uuid()"), F.lit(">")))
    headers = F.concat(
        F.lit(_VERSION + _LINE), _header("WARC-Type", kind), _header("WARC-Record-ID", own_uri),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(first, _header("WARC-Target-URI", F.col("url"))).otherwise(empty),
        F.when(first, _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))).otherwise(empty),
        F.when(F.col("revisit"), F.concat(
            _header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            _header("WARC-Refers-To", _record_uri(F.col("refers_to"))),
        )).otherwise(empty),
        F.when(parted, F.concat(
            _header("WARC-Segment-Number", number), _header(_RECORD_NUMBER, F.col("record_no").cast("string")),
        )).otherwise(empty),
        F.when(~first, _header("WARC-Segment-Origin-ID", _record_uri(F.col("page_id")))).otherwise(empty),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", (F.octet_length(http) + F.octet_length("data")).cast("string")),
    )
    # The two line ends after a record are the separator of the text file's rows.
    rows.select(F.concat(headers, F.lit(_LINE), http, "data").alias("value")).write.option("lineSep", _BLANK).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunked record table of WARC files.

    One row per segment: ``record_id`` (of the record it belongs to), ``record_no`` (set if it has several), ``chunk_no``, ``parted``, ``record_type``,
    ``refers_to``, ``declared_digest``, ``declared_bytes`` (of the whole payload) and ``data``.
    """
    rows = spark.read.option("lineSep", f"{_BLANK}{_VERSION}{_LINE}").text(path)
    head_end = F.locate(_BLANK, F.col("value"))
    split = rows.select(
        F.concat(F.lit(_LINE), F.substring("value", F.lit(1), head_end)).alias("head"),
        F.substring("value", head_end + 4, F.length("value")).alias("block"),
    )
    of = lambda name, column="head": F.nullif(F.regexp_extract(column, rf"(?i)\n{name}: *([^\r\n]*)", 1), F.lit(""))
    page = lambda uri: F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    # The last record of a file keeps its line ends, so the block is cut to its stated length.
    length = of("Content-Length").cast("int")
    block = F.when(F.octet_length("block") > length, F.substring(F.col("block").cast("binary"), F.lit(1), length).cast("string")).otherwise(F.col("block"))
    typed = split.select(
        of("WARC-Type").alias("type"), page(F.coalesce(of("WARC-Segment-Origin-ID"), of("WARC-Record-ID"))).alias("record_id"),
        of(_RECORD_NUMBER).cast("long").alias("record_no"),
        F.coalesce(of("WARC-Segment-Number").cast("int") - 1, F.lit(0)).alias("chunk_no"),
        of("WARC-Segment-Number").isNotNull().alias("parted"), page(of("WARC-Refers-To")).alias("refers_to"),
        F.regexp_replace(of("WARC-Payload-Digest"), "^sha1:", "").alias("declared_digest"), block.alias("block"),
    )
    http_end = F.when(F.col("type") == "continuation", F.lit(-3)).otherwise(F.locate(_BLANK, F.col("block")))
    http = F.concat(F.lit("\n"), F.substring("block", F.lit(1), http_end))
    return typed.select(
        "record_id", "record_no", "chunk_no", "parted", F.col("type").alias("record_type"), "refers_to", "declared_digest",
        F.when(F.col("type") != "continuation", F.regexp_extract(http, r"(?i)\nContent-Length: *(\d+)", 1).try_cast("long")).alias("declared_bytes"),
        F.substring("block", http_end + 4, F.length("block")).alias("data"),
    )


def _running_digests(batches):
    """Digest records whose chunks arrive in order, holding one chunk and one digest state at a time."""
    record, state, size = None, None, 0
    out: list[tuple] = []
    for batch in batches:
        for key, number, data in zip(*(c for c in batch.columns)):
            if number.as_py() == 0:
                if state:
                    out.append((record, size, state.hexdigest()))
                record, state, size = key.as_py(), hashlib.sha1(), 0
            content = data.as_py()
            state.update(content)
            size += len(content)
        if len(out) >= 1000:
            yield pa.RecordBatch.from_pydict(dict(zip(("record_id", "payload_bytes", "payload_digest"), map(list, zip(*out)))))
            out = []
    if state:
        out.append((record, size, state.hexdigest()))
    if out:
        yield pa.RecordBatch.from_pydict(
            dict(zip(("record_id", "payload_bytes", "payload_digest"), map(list, zip(*out)))),
            schema=pa.schema([("record_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]),
        )


def archived_payloads(chunks: DataFrame) -> DataFrame:
    """One row per archived record: id, size and SHA-1 digest of its payload, type, and the record it refers to.

    Sizes and digests of responses are taken from the content read back, those of revisits from
    their headers.  Records in one chunk are digested where they are read; chunks of larger ones are
    brought together in order and digested one after the other.
    """
    whole = chunks.where("not parted").select(
        "record_id", F.when(F.col("record_type") == "revisit", F.col("declared_bytes")).otherwise(F.octet_length("data")).cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("declared_digest")).otherwise(F.sha1("data")).alias("payload_digest"),
        "record_type", "refers_to",
    )
    parted = chunks.where("parted").select("record_id", "record_no", "chunk_no", F.col("data").cast("binary"))
    ordered = parted.repartition("record_no", "record_id").sortWithinPartitions("record_no", "record_id", "chunk_no")
    joined = ordered.drop("record_no").mapInArrow(_running_digests, "record_id long, payload_bytes long, payload_digest string")
    return whole.unionByName(joined.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("long")}))
