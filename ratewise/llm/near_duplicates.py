"""Find all documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Sets of a similarity of 0.8 differ in few shingles for their size.  The universe of shingles is cut by
hash into more segments than that, so two similar sets agree in whole segments, and a join on segment
hashes finds every such pair:

* Sets are taken by size band, since the number of differences allowed depends on the size.
* A band's segments are compared as they are, or, where sets are small, there are half as many and each
  is also indexed with one shingle left out.  ``allocate`` takes the way that costs less.
* Similar sets agree in several segments.  Sets that share too few with others are dropped, and the
  most frequent segments of the rest need no comparison.
* Sets that segments connect form families, which are compared block by block on the sets themselves.

Equal sets are one node from the start.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.texts import SPACED, extend_windows, find_words, give_back_memory, mix, text_slices
from ratewise.session import new_folder, write_table

SHINGLE_WORDS = 5
LARGEST_SET = 1 << 31
ROWS = 10_000
SLOTS = 1 << 20
# Sets compared at once, and shingles that their table has at a time.
BLOCK = 200
COLUMNS = 8192
# Price of comparing with a segment by chance, in hashes written.
CHANCE_COST = 50


def allocate(largest: int) -> tuple[int, int, bool]:
    """Differences allowed, number of segments, and whether shingles are left out, for a band up to this size.

    A set of a shingles and one of up to 1.25 a differ in at most a / 4 if their similarity is 0.8.
    """
    differences = largest // 4
    plain = differences + 1 + max(1, round(0.15 * differences))
    halved = differences // 2 + 1
    cost = plain * (1 + CHANCE_COST * np.exp(-largest / plain))
    return ((differences, plain, False) if cost <= (halved + largest) * (1 + CHANCE_COST * np.exp(-largest / halved))
            else (differences, halved, True))


@lru_cache(maxsize=1)
def _bands() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size of each band, with the band's allowed differences, segments and way of comparing."""
    first, rows = 1, []
    while first < LARGEST_SET:
        last = first * 5 // 4
        rows.append((first, *allocate(last)))
        first = last + 1
    return tuple(np.array(c) for c in zip(*rows, strict=True))


def shingle_sets(part) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all rows of a slice, row by row, and how many each row has."""
    words = find_words(part, SPACED)
    sizes = words.counts()
    found = []
    codes = words.codes
    for length in range(1, SHINGLE_WORDS + 1):
        if len(words.codes) < length:
            break
        codes = extend_windows(codes, words.codes, length)
        if length < SHINGLE_WORDS:
            rows = np.flatnonzero(sizes == length)
            at = words.bounds[rows]
        else:
            rows = np.repeat(np.arange(part.rows), np.maximum(sizes - length + 1, 0))
            at = np.arange(len(codes))
            at = at[at + length <= words.bounds[1:][np.searchsorted(words.bounds[1:], at, side="right")]]
        found.append((rows, mix(codes[at] + np.uint64(length))))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(part.rows, np.int64)
    rows, keys = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], np.bincount(rows[new], minlength=part.rows)


def _row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]


def set_ids(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's set."""
    return mix(_row_sums(mix(codes), counts) + counts.astype(np.uint64)).view(np.int64)


def segment_hashes(codes: np.ndarray, counts: np.ndarray, lower: bool):
    """Segment hashes of each row's set in its own size band, or in the band below.

    Returns rows, hashes, and for each row how many of its hashes a similar set must share.
    """
    firsts, allowed, segments, leave_out = _bands()
    band = np.searchsorted(firsts, counts, side="right") - 1 - lower
    # Sets without any allowed difference are similar only to equal ones.
    used = (band >= 0) & (counts > 0)
    used &= allowed[np.maximum(band, 0)] > 0
    band = np.maximum(band, 0)
    m = np.where(used, segments[band], 0)
    base = np.cumsum(m) - m
    rows = np.repeat(np.arange(len(counts)), counts)
    inside = used[rows]
    rows, own = rows[inside], codes[inside]
    place = base[rows] + (mix(own ^ np.uint64(0x5851F42D4C957F2D)) % m[rows].astype(np.uint64)).astype(np.int64)
    parts = mix(own + np.uint64(0x14057B7EF767814F))
    order = np.argsort(place)
    sizes = np.bincount(place, minlength=int(m.sum()))
    sums = _row_sums(parts[order], sizes)
    row_of = np.repeat(np.arange(len(counts)), m)
    tag = mix((band[row_of].astype(np.uint64) << np.uint64(32)) + (np.arange(len(row_of)) - base[row_of]).astype(np.uint64))
    empty = np.bincount(row_of[sizes == 0], minlength=len(counts))
    need = np.where(leave_out[band], 1, m - allowed[band] - empty)
    # Empty segments say nothing, unless they are all that two sets may agree in.
    kept = (sizes > 0) | leave_out[band[row_of]] | (need[row_of] < 1)
    found_rows, hashes = [row_of[kept]], [mix(sums[kept] ^ tag[kept])]
    without = leave_out[band[rows]]
    if without.any():
        found_rows.append(rows[without])
        hashes.append(mix((sums[place[without]] - parts[without]) ^ tag[place[without]]))
    return np.concatenate(found_rows), np.concatenate(hashes).view(np.int64), np.maximum(need, 1)


def _slices(column: pa.Array):
    for first in range(0, len(column), ROWS):
        for part in text_slices(column.slice(first, ROWS)):
            part.first_row += first
            yield part


def _sets(docs: DataFrame) -> DataFrame:
    """``doc_id, key, n_shingles, node``: the size and id of each row's set; without words there is no node."""
    def run(batches):
        for batch in batches:
            for part in _slices(batch.column(1)):
                codes, counts = shingle_sets(part)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(part.first_row, part.rows) for i in (0, 2)), pa.array(counts.astype(np.int64)),
                     pa.array(set_ids(codes, counts), mask=counts == 0)], ["doc_id", "key", "n_shingles", "node"])
        give_back_memory()

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")).mapInArrow(
        run, "doc_id long, key long, n_shingles long, node long")


def _segments(docs: DataFrame) -> DataFrame:
    """``hash, node, need``: a row for each segment hash; ``need`` is negative for the lower band."""
    def run(batches):
        for batch in batches:
            for part in _slices(batch.column(1)):
                codes, counts = shingle_sets(part)
                nodes = set_ids(codes, counts)
                first = np.zeros(len(nodes), bool)
                first[np.unique(nodes, return_index=True)[1]] = True
                codes, counts = codes[np.repeat(first, counts)], counts[first]
                nodes = nodes[first]
                for lower in (False, True):
                    rows, hashes, need = segment_hashes(codes, counts, lower)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes), pa.array(nodes[rows]), pa.array((-need if lower else need)[rows].astype(np.int32))],
                        ["hash", "node", "need"])
        give_back_memory()

    return docs.mapInArrow(run, "hash long, node long, need int")


def _chosen_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``node, codes`` of the documents in ``chosen``, read anew from their texts.

    A bit field of fixed size tells tasks which documents they can pass over; a join settles the rest.
    """
    spark = docs.sparkSession
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int")
    wanted = np.zeros(SLOTS, bool)
    wanted[[r[0] for r in chosen.select(slot).distinct().collect()]] = True
    shared = spark.sparkContext.broadcast(np.packbits(wanted))

    def run(batches):
        field = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(field[batch.column(0).to_numpy()]))
            for part in _slices(batch.column(1)):
                codes, counts = shingle_sets(part)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_ids(codes, counts)), pa.ListArray.from_arrays(offsets, pa.array(codes.view(np.int64)))],
                    ["node", "codes"])
        give_back_memory()

    found = docs.select(slot.alias("slot"), "text").mapInArrow(run, "node long, codes array<long>")
    return found.join(chosen.select("node"), "node", "left_semi").groupBy("node").agg(F.first("codes").alias("codes"))


def _linked(codes: pa.ListArray, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a block, no more than it has sets."""
    n, counts = len(codes), codes.value_lengths().to_numpy()
    _, column, often = np.unique(codes.flatten().to_numpy(), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(n), counts)
    several = often[column] > 1  # a shingle of one set is in no intersection
    names, column = np.unique(column[several], return_inverse=True)
    rows, common = rows[several], np.zeros((n, n), np.float32)
    for first in range(0, len(names), COLUMNS):
        own = (column >= first) & (column < first + COLUMNS)
        table = np.zeros((n, min(COLUMNS, len(names) - first)), np.float32)
        table[rows[own], column[own] - first] = 1
        common += table @ table.T
    similar = 100 * common >= percent * (counts[:, None] + counts - common)
    links, waiting = [], np.ones(n, bool)
    while waiting.any():
        reached = [int(np.argmax(waiting))]
        waiting[reached[0]] = False
        for at in reached:
            new = np.flatnonzero(similar[at] & waiting)
            waiting[new] = False
            links += [(at, int(i)) for i in new]
            reached += new.tolist()
    return links


def _links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join all similar sets of each family.

    A family is compared in blocks of about ``BLOCK`` sets, each pair of blocks in a group of its own,
    so that no task holds a large family and no pairs are written but links.
    """
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = families.join(sizes, "component").select("node", "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    spread = own.join(sets, "node").select(
        "node", "codes", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table["node"].to_numpy()
        found = np.array(_linked(table["codes"].chunk(0), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return spread.groupBy("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
                          ).applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Words are runs of characters other than ASCII white space, and A-Z count as a-z.  A text of fewer
    than five words has one shingle.  Documents are linked when their similarity is 0.8 or more, and
    ``component_id`` is the smallest id that links reach.  Null and empty texts have no shingles and
    link with nothing.  Rows that repeat an id are documents of their own and may share a component.
    """
    return _classified(docs, doc_id, text).select("doc_id", "n_shingles", "component_id")


def remove_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies: that with the smallest id; other columns stay as they are.

    Rows without words are in no group and stay.  Of rows that repeat both id and text, one stays.
    """
    spark = docs.sparkSession
    rows = write_table(_classified(docs, doc_id, text).where("n_shingles > 0").select("doc_id", "key", "component"),
                       new_folder(spark, "classes"))
    first = rows.groupBy("component").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "key"))["key"].alias("first"))
    first = write_table(first.where("n > 1").drop("n"), new_folder(spark, "first-copies"))
    copies = rows.join(first, "component").groupBy("key").agg(F.count("*").alias("n"), F.max(F.col("key") == F.col("first")).alias("stays"))
    copies = write_table(copies.where("n > 1 OR NOT stays"), new_folder(spark, "copies"))
    names = [f"c{i}" for i in range(len(docs.columns))]
    keyed = docs.toDF(*names).withColumn("key", F.xxhash64(
        F.col(names[docs.columns.index(doc_id)]).cast("long"), names[docs.columns.index(text)]))
    single = keyed.join(copies.select("key"), "key", "left_anti")
    repeated = keyed.join(copies.where("stays").select("key"), "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(repeated).select(*names).toDF(*docs.columns)


def _classified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id, key, n_shingles, component, component_id`` for every row; ``key`` stands for its id and text."""
    spark, percent = docs.sparkSession, 80

    def save(df, name):
        return write_table(df, new_folder(spark, name))

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    members = save(_sets(docs), "set-members")
    nodes = save(members.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_docs"), F.first("n_shingles").alias("n_shingles")), "set-nodes")

    # Hashes found in different sets, each set once.
    same = Window.partitionBy("hash")
    shared = (_segments(docs).withColumn("low", F.min("node").over(same)).withColumn("high", F.max("node").over(same))
              .where("low != high").groupBy("hash", "node").agg(F.first("need").alias("need")))
    shared = save(shared, "shared-segments")
    sizes = shared.groupBy("hash").agg(F.count("*").alias("size"))
    # Two similar sets still meet if each leaves out its most frequent hashes, one fewer than they must share.
    ranked = shared.join(sizes, "hash").withColumn("place", F.row_number().over(
        Window.partitionBy("node", F.signum("need")).orderBy(F.desc("size"), "hash")))
    groups = save(ranked.where("place >= abs(need)").select("hash", "node"), "segment-groups")
    chosen = groups.select("node").distinct().join(nodes, "node")
    sets = save(_chosen_sets(docs, chosen), "sets")

    # Similar sets share a hash, so they are in one family of sets that hashes connect.
    candidates = groups.select(F.col("node").alias("a"), F.min("node").over(same).alias("b")).distinct()
    families = save(connected_components(candidates), "families")
    parts = save(connected_components(_links(sets, families, percent)), "components")

    lowest = parts.join(nodes, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = nodes.where("n_docs > 1").join(parts, "node", "full").join(lowest, "component", "left").select(
        "node", "component", F.coalesce("component_id", "doc_id").alias("component_id"))
    named = save(named, "named-components")
    return members.join(named, "node", "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("component", "node").alias("component"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
