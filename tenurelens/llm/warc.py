"""Web pages in WARC archives: writing them, and reassembling what archives hold."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.llm.tables import send_small_batches
from tenurelens.session import checkpointed

VERSION = b"WARC/1.1\r\n"
#: What the records of all versions start with.
MARK = b"WARC/1."
GAP = b"\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
BROADCAST_DIGESTS = 100_000
#: Parsed records: ``block`` is a segment's block, or the payload of a record that has no segments.
RECORD = (
    "record_id string, record_type string, url string, refers_to string, payload_digest string, "
    "number int, total long, block binary"
)
NAMES = [field.split(" ")[0] for field in RECORD.split(", ")]
ARROW_TYPES = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]


def chunked(payload: bytes, size: int = 1 << 16) -> bytes:
    """Chunked transfer framing. No chunk holds a whole WARC version line, so records can be told apart by it."""
    cuts = {*range(size, len(payload), size), *(m.start() + 4 for m in re.finditer(re.escape(VERSION), payload))}
    edges = [0, *sorted(cuts), len(payload)]
    parts = [payload[a:b] for a, b in zip(edges, edges[1:], strict=False) if a < b]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[line + 2 : line + 2 + size]
        at = line + 2 + size
        if len(part) < size or body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at += 2


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP response, without transfer framing."""
    head, _, body = block.partition(GAP)
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


class Archive:
    """Records of an archive that comes in order, cut at every ``MARK``.

    A payload may hold the mark too, so pieces are put together until a
    record is as long as its header says.
    """

    def __init__(self) -> None:
        self.held = b""

    def add(self, piece: bytes) -> tuple[dict[str, str], bytes] | None:
        """The header (names in lower case) and block of the record that ``piece`` completes, if any."""
        if not self.held and not piece.strip():
            return None
        self.held = self.held + MARK + piece if self.held else piece
        head, gap, rest = self.held.partition(GAP)
        if not gap:
            return None
        fields, name = {}, ""
        for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:]:
            if line[:1] in " \t":  # a folded line
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        size = int(fields["content-length"])
        if len(rest) < size:
            return None
        self.held = b""
        return fields, rest[:size]

    def end(self) -> None:
        if self.held:
            raise ValueError(f"an archive is cut short in a record that starts with {self.held[:200]!r}")


def record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    head = {"WARC-Type": kind, **fields, "Content-Length": len(block)}
    lines = "".join(f"{k}: {re.sub(r'[\x00-\x1f]', ' ', str(v))}\r\n" for k, v in head.items() if v is not None)
    return VERSION + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block


def write_warc(pages: DataFrame, folder: str, segment_bytes: int = 1 << 20, least_revisit: int = 1000) -> None:
    """Write a WARC record per page into gzipped archives in ``folder``.

    ``pages`` has page_id, url and payload (binary). Of pages with equal
    payloads of at least ``least_revisit`` bytes, the one with the largest
    page_id is stored as a response and the others as revisits to it; pages
    that tie for it are all responses. Blocks longer than ``segment_bytes``
    go on in continuation records. Null payloads count as empty.
    """
    send_small_batches(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = pages.where(F.octet_length("payload") >= least_revisit).groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("n")
    )
    repeated = checkpointed(repeated.where("n > 1").drop("n"))
    if repeated.count() <= BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written: list[bytes] = []
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                name = f"<urn:page:{page_id}:{digest}>"
                common = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
                http = {"Content-Type": "application/http; msgtype=response"}
                if refers_to is not None:
                    found = [record("revisit", {
                        **common, **http, "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    }, HTTP + b"\r\n")]
                else:
                    block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                    split = len(parts) > 1
                    found = [record("response", {**common, **http, "WARC-Segment-Number": 1 if split else None}, parts[0])]
                    for k, part in enumerate(parts[1:], 2):
                        found.append(record("continuation", {
                            "WARC-Record-ID": f"{name[:-1]}:{k}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name,
                            "WARC-Segment-Number": k, "WARC-Segment-Total-Length": len(block) if k == len(parts) else None,
                        }, part))
                written += found
            yield pa.RecordBatch.from_arrays([pa.array(written, pa.binary())], names=["value"])

    rows = pages.join(repeated, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload", "digest",
        F.when(F.col("page_id").eqNullSafe(F.col("kept")), None).otherwise(F.col("kept").cast("string")).alias("refers_to"),
    )
    written = rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    options = {"lineSep": GAP.decode(), "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    written.write.options(**options).text(folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The responses and revisits in ``folder``, whole and decoded, from WARC 1.0 and 1.1 files of any origin.

    Columns: record_id, record_type, url, refers_to (a record_id),
    payload_digest and payload (binary; null for revisits). Records continued
    in further segments are grouped by the first one's id, joined in order
    of segment number and held against the total length. Records stored twice
    come out twice. Missing or short segments and broken framing are errors.
    Other types of records are passed over. Uncompressed files are read in
    parts; one whose payloads hold ``WARC/1.`` where a part starts is an error
    too, and can be read once it is compressed.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = Archive()
        for batch in batches:
            found = []
            for fields, block in filter(None, map(archive.add, batch.column(0).to_pylist())):
                if fields["warc-type"] not in ("response", "revisit", "continuation"):
                    continue
                number = int(fields.get("warc-segment-number", 0))
                http = fields.get("content-type", "application/http").lower().startswith("application/http")
                found.append((
                    fields.get("warc-segment-origin-id", fields["warc-record-id"]), fields["warc-type"],
                    *(fields.get(name) for name in ("warc-target-uri", "warc-refers-to", "warc-payload-digest")),
                    number, int(fields.get("warc-segment-total-length", 0)), payload_of(block) if http and not number else block,
                ))
            if found:
                columns = [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), ARROW_TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=NAMES)
        archive.end()

    def join(blocks: pd.Series, totals: pd.Series, names: pd.Series) -> pd.Series:
        out = []
        for parts, total, name in zip(blocks, totals, names, strict=True):
            block = b"".join(bytes(part["block"]) for part in parts)
            if [part["number"] for part in parts] != list(range(1, len(parts) + 1)) or len(block) != total:
                raise ValueError(f"segments of record {name} are missing")
            out.append(payload_of(block))
        return pd.Series(out, dtype=object)

    text = spark.read.option("lineSep", MARK.decode()).text(folder)
    records = text.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD)
    kept = ["record_id", "record_type", "url", "refers_to", "payload_digest"]
    first = F.max(F.when(F.col("number") == 1, F.struct("record_type", "url", "refers_to", "payload_digest"))).alias("first")
    joined = (
        records.where("number > 0").groupBy("record_id")
        .agg(
            first, F.array_sort(F.collect_set(F.struct("number", "block"))).alias("blocks"),
            F.max("total").alias("total"), F.count_if(F.col("number") == 1).alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
        .select("record_id", "first.*", F.pandas_udf(join, "binary")("blocks", "total", "record_id").alias("block"))
    )
    return records.where("number = 0").select(*kept, "block").unionByName(joined).select(
        *kept, F.when(F.col("record_type") != "revisit", F.col("block")).alias("payload")
    )
