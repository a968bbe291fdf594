"""Web archives: writing pages as WARC records, and reading archives in parallel ranges.

Every record is a gzip member of its own, so an archive can be read from any byte on.  A reading
task scans its range for the gzip magic number, checks each candidate by unpacking the start of its
header, and owns the records that begin inside its range, reading past the end to finish the last.

Archives are reached through Arrow's file systems, which serve local and shared folders, HDFS and
the common object stores.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleflat.session import broadcast_if_small, cut_lineage, scratch_path

# Shorter payloads are always stored, as a revisit record would hardly be smaller.
REVISIT_BYTES = 1_000
SPLIT_BYTES = 64 << 20
READ_BYTES = 1 << 20
GZIP_MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record(page_id: str, url: str | None, payload: bytes, length: int, digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member.  A revisit has the answer's HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:  # line ends would break the header
        header.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join([*header, "", ""]).encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to new archives in ``folder``; gives ``path, bytes, records``.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the largest ``page_id`` is
    stored as a response and the others as revisits of it.  Rows that share that largest id are all
    responses.  A null html is an empty payload; a null id or url stays null.

    Only archives in the returned table are complete: a task that is run again writes to a new name.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (
        known.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    rows = known.join(broadcast_if_small(cut_lineage(repeated, "repeated-payloads")), "digest", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "digest",
        F.octet_length("payload").alias("length"), refers_to.cast("string").alias("refers_to"),
        F.when(refers_to.isNull(), F.col("payload")).otherwise(b"").alias("payload"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        path, out, size, n = f"part-{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                packed = record(row.page_id, row.url, bytes(row.payload), row.length, row.digest, row.refers_to)
                out.write(packed)
                size, n = size + len(packed), n + 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{path}"], "bytes": [size], "records": [n]})

    return cut_lineage(rows.mapInPandas(write, "path string, bytes bigint, records bigint"), "archives")


def members(store: fs.FileSystem, path: str, start: int, end: int) -> Iterator[bytes]:
    """The unpacked WARC records that begin at bytes ``start`` to ``end - 1`` of an archive."""
    with store.open_input_file(path) as file:
        size = file.size()
        at, data = start, b""  # data is what has been read from `at` on

        def more() -> bool:
            nonlocal data
            read = file.read_at(min(READ_BYTES, size - at - len(data)), at + len(data)) if at + len(data) < size else b""
            data += read
            return bool(read)

        while at < end:
            found = data.find(GZIP_MAGIC)
            if found < 0:
                # The magic number may lie across the end of what has been read.
                skip = max(0, len(data) - len(GZIP_MAGIC) + 1)
                at, data = at + skip, data[skip:]
                if not more():
                    return
                continue
            at, data = at + found, data[found:]
            if at >= end:
                return
            unpack, parts, used, is_record = zlib.decompressobj(wbits=31), [], 0, None
            try:
                while not unpack.eof:
                    if used == len(data) and not more():
                        break
                    piece = unpack.decompress(data[used:])
                    used = len(data) - len(unpack.unused_data)
                    parts.append(piece)
                    if is_record is None and sum(map(len, parts)) >= 5:
                        is_record = b"".join(parts).startswith(b"WARC/")
                        if not is_record:
                            break
                    if not unpack.eof and used > READ_BYTES:  # what is unpacked need not stay
                        at, data, used = at + used, data[used:], 0
            except zlib.error:
                is_record = False
            if is_record and unpack.eof:
                yield b"".join(parts)
                at, data = at + used, data[used:]
            else:  # chance bytes, or a record cut off: go on behind this magic number
                at, data = at + 1, data[1:]


def parse_record(raw: bytes) -> tuple | None:
    """The columns of RECORDS; None for a record that is no page, such as an archive's own description."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {name.lower(): value for name, value in fields.items()}
    kind = fields.get("warc-type")
    page = re.fullmatch(r"<urn:page:(-?\d*)>", fields.get("warc-record-id", ""))
    if kind not in ("response", "revisit") or not page:
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if kind == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"page {page[1]}: the payload does not match its record")
    refers_to = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get("warc-refers-to", ""))
    page_id = int(page[1]) if page[1] else None
    return page_id, fields.get("warc-target-uri"), length, digest, kind, int(refers_to[1]) if refers_to else None, payload


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The pages of ``archives`` (``path, bytes``), one row per record (see RECORDS).

    Archives of any size are read in ranges of ``split_bytes``, each range by one task.  A revisit
    gives the length and digest of the full payload, and no payload.
    """
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("bigint"))
    ranges = archives.where("bytes > 0").select("path", F.explode(starts).alias("start"))
    columns = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                store, inside = open_store(path)
                rows, held = [], 0
                for raw in members(store, inside, start, start + split_bytes):
                    if row := parse_record(raw):
                        rows.append(row)
                        held += len(raw)
                    if held > 8 * READ_BYTES:
                        yield _records(rows, columns)
                        rows, held = [], 0
                yield _records(rows, columns)

    # As many tasks as ranges: their rows are tiny, so left to itself Spark would merge them into one.
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, RECORDS)


def _records(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    return frame.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared checkpoint folder and read them back."""
    return read_archives(write_archives(pages, scratch_path(spark, "warc")))
