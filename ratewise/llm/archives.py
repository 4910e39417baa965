"""Web archives packed in ZIP files: write pages as WARC records, and read records by their place.

An archive is a ZIP file whose members are stored as they are: ``archive/data.warc.gz`` with one gzip
member per record, and ``indexes/index.tsv`` with the place of each record.  A reader takes the ZIP
directory from the end of the file (also in its 64-bit form), finds both members, reads the index, and
fetches only the records that are wanted.  Nothing is unpacked to disk.

A page whose content stands in an earlier page is written as a ``revisit`` record without it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.folders import open_store, shared_folder
from ratewise.session import new_folder, write_table

ARCHIVE_BYTES = 1 << 30
TASK_BYTES = 64 << 20
READ_BYTES = 8 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.tsv"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LOCAL = struct.Struct("<4s5H3I2H")
_CENTRAL = struct.Struct("<4s6H3I5H2I")
_END = struct.Struct("<4s4H2IH")
_END64 = struct.Struct("<4sQ2H2I4Q")
_LOCATOR64 = struct.Struct("<4sIQI")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A compressed WARC record; with ``refers_to`` it has the HTTP headers, but not the payload."""
    digest = base32_sha1(payload)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    target = " ".join((url or "").split())
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Target-URI: {target}",
               f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of an uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, page: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write each page as a record and return the table of archives: ``path, n_records, n_bytes``.

    Of pages with equal content of at least ``min_revisit_bytes``, the one with the smallest id is
    written in full (each of them, if rows repeat it), and the others refer to it.  Content is UTF-8; a null page is empty.  Rows
    without an id are written in full.  Tasks that run again write new archives, and only those in the
    returned table count.
    """
    spark = pages.sparkSession
    folder = folder or shared_folder(spark, "archives")
    rows = pages.select(F.col(page).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    firsts = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy(digest.alias("digest"))
              .agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first < last").drop("last"))
    # Read back from files, so that the rows of very frequent content can be split among tasks.
    firsts = write_table(firsts, new_folder(spark, "first-pages"))
    joined = rows.withColumn("digest", digest).join(firsts, "digest", "left").select(
        "page", "url", "html", F.when(F.col("page") > F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches):
        store, path = open_store(folder)
        records = ((batch, i) for batch in batches for i in range(batch.num_rows))
        row = next(records, None)
        while row:
            name, places, at = f"{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(DATA, "w", force_zip64=True) as member:
                    while row and at < ARCHIVE_BYTES:
                        batch, i = row
                        number, address, text, refers_to = (c[i].as_py() for c in batch.columns)
                        record = make_record(number, address, text.encode(), refers_to)
                        member.write(record)
                        places.append(f"{'' if number is None else number}\t{at}\t{len(record)}\n")
                        at += len(record)
                        row = next(records, None)
                archive.writestr(INDEX, "".join(places))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": pa.array([len(places)], pa.int64()),
                                              "n_bytes": pa.array([at], pa.int64())})

    written = joined.mapInArrow(write, "path string, n_records long, n_bytes long")
    return write_table(written, new_folder(spark, "archive-table"))


def stored_members(read_at, size: int) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file begin and how long they are.

    ``read_at(length, offset)`` reads from the file.  Compressed members are left out.
    """
    tail_at = max(0, size - _END.size - 0xFFFF)
    tail = read_at(size - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file, or an incomplete one")
    *_, length, start, _ = _END.unpack_from(tail, at)
    locator = tail_at + at - _LOCATOR64.size
    if locator >= 0:
        mark, _, end_at, _ = _LOCATOR64.unpack(read_at(_LOCATOR64.size, locator))
        if mark == b"PK\x06\x07":
            *_, length, start = _END64.unpack(read_at(_END64.size, end_at))
    directory, at, found = read_at(length, start), 0, {}
    while at < len(directory):
        (_, _, _, _, method, _, _, _, packed, full, n_name, n_extra, n_comment, _, _, _, offset) = (
            _CENTRAL.unpack_from(directory, at))
        name = directory[at + _CENTRAL.size:at + _CENTRAL.size + n_name].decode()
        extra = directory[at + _CENTRAL.size + n_name:at + _CENTRAL.size + n_name + n_extra]
        while len(extra) >= 4:  # 64-bit sizes and offset stand in an extra field, if they are needed
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                offset = wide.pop(0) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n:]
        if method == 0:
            head = _LOCAL.unpack(read_at(_LOCAL.size, offset))
            found[name] = offset + _LOCAL.size + head[-2] + head[-1], packed
        at += _CENTRAL.size + n_name + n_extra + n_comment
    return found


def read_archives(spark: SparkSession, archives: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Records of archives: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.

    The payload of a revisit is null; its size and digest are those of the content it refers to.
    Digests of payloads are computed anew, and a record that doesn't match its own raises an error.
    ``wanted``, a table with the column ``page_id``, limits the records that are read.
    """
    def index(batches):
        for batch in batches:
            for address in batch["path"].to_pylist():
                store, path = open_store(address)
                with store.open_input_file(path) as file:
                    members = stored_members(file.read_at, file.size())
                    base, (at, length) = members[DATA][0], members[INDEX]
                    places = [line.split("\t") for line in file.read_at(length, at).decode().splitlines()]
                for first in range(0, len(places), 10_000):
                    some = places[first:first + 10_000]
                    yield pa.RecordBatch.from_pydict({
                        "path": [address] * len(some), "page": pa.array([int(p[0]) if p[0] else None for p in some], pa.int64()),
                        "at": pa.array([base + int(p[1]) for p in some], pa.int64()),
                        "length": pa.array([int(p[2]) for p in some], pa.int64())})

    n_archives, n_bytes = archives.agg(F.count("*"), F.sum("n_bytes")).first()
    places = archives.select("path").repartition(max(1, n_archives)).mapInArrow(
        index, "path string, page long, at long, length long")
    if wanted is not None:
        places = places.join(wanted.select(F.col("page_id").alias("page")).distinct(), "page", "left_semi")
    # Neighbouring records are fetched together, a few megabytes at a time.
    blocks = places.groupBy("path", F.floor(F.col("at") / READ_BYTES).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "length"))).alias("places"))
    # The rows say little about the work behind them, so they are dealt to tasks by the archives' size.
    blocks = blocks.repartition(max(1, n_archives, (n_bytes or 0) // TASK_BYTES))

    def read(batches):
        for batch in batches:
            for address, places in zip(batch["path"].to_pylist(), batch["places"].to_pylist(), strict=True):
                store, path = open_store(address)
                start, last = places[0]["at"], places[-1]
                with store.open_input_file(path) as file:
                    data = memoryview(file.read_at(last["at"] + last["length"] - start, start))
                rows = []
                for p in places:
                    at = p["at"] - start
                    warc, http, payload = parse_record(zlib.decompress(data[at:at + p["length"]], 31))
                    digest, kind = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"]
                    if kind == "response" and base32_sha1(payload) != digest:
                        raise ValueError(f"damaged record at {p['at']} of {address}")
                    number = warc["WARC-Record-ID"][10:-1]
                    rows.append({"page_id": int(number) if number else None, "url": warc["WARC-Target-URI"] or None,
                                 "record_type": kind,
                                 "refers_to": int(warc["WARC-Refers-To"][10:-1]) if kind == "revisit" else None,
                                 "payload_bytes": len(payload) if kind == "response" else int(http["Content-Length"]),
                                 "payload_digest": digest, "payload": payload if kind == "response" else None})
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    return blocks.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                   "payload_digest string, payload binary")


_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("payload", pa.binary())])
