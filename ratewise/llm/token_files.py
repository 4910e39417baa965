"""Write the token ids of a corpus to packed binary files, and read them back.

Documents are put in order by range partitioning, and each partition becomes one file.  A file is a
sequence of packed lists (see ``packed``), one for each few thousand documents, followed by a
directory: for each list its place, and for each document its id and number of tokens.  A table of
the files, with the number of ids before each, places every document in the whole stream.

File layout: packed lists; directory (Arrow IPC); length of the directory (8 bytes); ``TOKF``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.folders import open_store, shared_folder
from ratewise.llm.packed import pack, unpack
from ratewise.llm.spans import SpanMemo, encoded_slices, mark_edges, tidied
from ratewise.llm.texts import SPACES
from ratewise.llm.token_counts import BATCH, load_tokenizer, special_strings
from ratewise.session import new_folder, write_table

# Words that one worker process remembers; encoding takes most of the time, so these are more than elsewhere.
REMEMBERED_WORDS = 800_000

_END = struct.Struct("<Q4s")
_MARK = b"TOKF"


def _cut_words(part, special: list[bytes]):
    """Spans between ASCII white space, cut further between letters and marks."""
    data = part.data
    inside = ~SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    raw = data.tobytes()
    if not any(s in raw for s in special):
        starts |= mark_edges(data)
    rows = part.bounds[:-1][part.bounds[:-1] < len(data)]
    starts[rows] = inside[rows]
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:] | starts[1:]
    last[rows[rows > 0] - 1] = True
    return np.flatnonzero(starts), np.flatnonzero(inside & last) + 1


@lru_cache(maxsize=1)
def _encoder(definition: str) -> tuple[SpanMemo, list[bytes]]:
    tokenizer = load_tokenizer(definition)

    def encode(spans: list[bytes]) -> list[list[int]]:
        found: list[list[int]] = []
        for first in range(0, len(spans), BATCH):
            texts = [s.decode("utf-8", "replace") for s in spans[first:first + BATCH]]
            found += [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return found

    return SpanMemo(encode, REMEMBERED_WORDS), special_strings(tokenizer)


def _finish(out, *directory: dict[str, pa.Array]) -> None:
    """Write the directory's tables at the end of a file and close it."""
    sink = pa.BufferOutputStream()
    for columns in directory:
        table = pa.table(columns)
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
    data = sink.getvalue()
    out.write(data)
    out.write(_END.pack(data.size, _MARK))
    out.close()


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", folder: str | None = None) -> DataFrame:
    """Encode texts in ascending order of their id and write them to files in a shared folder.

    For tokenizers that drop white space and keep letters apart from marks.  Each document ends with
    ``end_id``; a null or empty text has only that.  Rows without an id come first, and rows with
    equal ids stand in an order fixed by their texts.  The session's
    number of shuffle partitions decides how many files there are.  Returns a table of the files in order:
    ``file, path, n_docs, n_ids, ids_before``.  A task that runs again writes a new file, and only
    files named in the table count.
    """
    spark = docs.sparkSession
    folder = folder or shared_folder(spark, "token-files")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches):
        memo, special = _encoder(definition.value)
        lists, ids, sizes, at, total = [], [], [], 0, 0
        store, path = open_store(folder)
        name, out = f"{uuid.uuid4().hex}.ids", None
        for batch in tidied(batches):
            if not batch.num_rows:
                continue
            out = out or store.open_output_stream(f"{path}/{name}")
            for part, found, counts in encoded_slices(batch.column(1), memo, lambda p: _cut_words(p, special)):
                ends = np.cumsum(counts + 1)
                whole = np.full(ends[-1], end_id, np.uint64)
                whole[np.setdiff1d(np.arange(len(whole)), ends - 1, assume_unique=True)] = found
                packed = pack(whole)
                out.write(packed)
                lists.append((at, len(packed), part.rows))
                at, total = at + len(packed), total + len(whole)
                ids.append(batch.column(0).slice(part.first_row, part.rows))
                sizes.append(counts + 1)
        if out is None:
            return
        _finish(out, {"doc_id": pa.concat_arrays(ids), "n": pa.array(np.concatenate(sizes))},
                {k: pa.array(v) for k, v in zip(("at", "bytes", "docs"), zip(*lists), strict=True)})
        yield pa.RecordBatch.from_pydict({
            "path": [f"{folder}/{name}"],
            "n_docs": pa.array([sum(map(len, sizes))], pa.int64()), "n_ids": pa.array([total], pa.int64()),
            "part": pa.array([_partition()], pa.int32())})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    written = ordered.mapInArrow(write, "path string, n_docs long, n_ids long, part int")
    table = write_table(written, new_folder(spark, "token-file-table"))
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return table.select(F.row_number().over(Window.orderBy("part")).alias("file"), "path", "n_docs", "n_ids",
                        F.coalesce(before, F.lit(0)).alias("ids_before"))


def _partition() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _directory(store, path: str) -> tuple[pa.Table, pa.Table]:
    size = store.get_file_info(path).size
    with store.open_input_file(path) as file:
        length, mark = _END.unpack(file.read_at(_END.size, size - _END.size))
        if mark != _MARK:
            raise ValueError(f"{path} is not a complete token file")
        reader = pa.BufferReader(file.read_at(length, size - _END.size - length))
        return pa.ipc.open_stream(reader).read_all(), pa.ipc.open_stream(reader).read_all()


def read_token_files(spark: SparkSession, files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before it.  The checksum covers the ids as
    little-endian 32-bit numbers.
    """
    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def read(batches):
        for batch in batches:
            for address, before in zip(batch["path"].to_pylist(), batch["ids_before"].to_pylist(), strict=True):
                store, path = open_store(address)
                docs, lists = _directory(store, path)
                row = 0
                with store.open_input_file(path) as file:
                    for at, length, n in zip(*(lists[c].to_pylist() for c in ("at", "bytes", "docs")), strict=True):
                        ids = unpack(file.read_at(length, at)).astype("<u4")
                        own = docs.slice(row, n).combine_chunks()
                        sizes = own["n"].to_numpy()
                        ends = np.cumsum(sizes)
                        raw = memoryview(ids.tobytes())
                        sums = [zlib.crc32(raw[4 * (e - s):4 * e]) for s, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
                        columns = [own["doc_id"].combine_chunks(), pa.array(before + ends - sizes), pa.array(sizes),
                                   pa.array(sums, pa.int64())]
                        if with_ids:
                            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                            columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int64))))
                        columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
                        yield pa.RecordBatch.from_arrays(columns, names)
                        row, before = row + n, before + int(ends[-1])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    spread = files.select("path", "ids_before").repartition(max(1, files.count()))
    return spread.mapInArrow(read, schema)
