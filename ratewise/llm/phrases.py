"""Mine collocations: phrases whose words stand together more often than their parts explain.

Counting every phrase of a corpus takes its suffixes, cut off after ``max_words`` words.  They are far
too many to sort in one place, so they are partitioned by how they begin:

1. Words are counted as one-word prefixes, together with the bytes of the suffixes they begin.
2. Light prefixes are dealt to groups of suffixes that each fit the memory budget.  A prefix that is too
   heavy for one group is extended by the next word, and its extensions are counted and dealt instead.
3. Each group builds the part of the suffix tree below its prefixes by itself, level by level, and reads
   off how often each phrase occurs: the total of the leaves below it.  Branches that are too rare to
   matter are not followed further.

Words are compared exactly throughout.  Only the heavy prefixes are sent to all tasks.  There are at most
``max_words`` of them for each memory budget that the suffixes fill.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.texts import give_back_memory, text_slices
from ratewise.llm.vocabulary import number_spans
from ratewise.session import new_folder, write_table

#: Bytes of suffixes that one group may hold, and bytes of text that a task cuts into suffixes at a time.
GROUP_BYTES = 12 << 20
CHUNK_BYTES = 4 << 20
NO_LANGUAGE = "und"

_SCALE = 1_000_000
_SPLIT_RANKS = 64  # first cuts of a ranking are made in so many shares

# Lower-cases A-Z and makes every end of a piece a line feed and every other white space a space.
_BREAK, _SPACE = 10, 32
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else _BREAK if b in b".,;:!?\n\v\f\r" else _SPACE if b == 9 else b
                for b in range(256))


def _chunks(texts: pa.Array, depth: int):
    """Distinct words of a few megabytes of text, and for each place the ``depth`` words from there on.

    Yields the words and a matrix of their numbers; -1 stands where the piece has ended.  A text may
    fall into several chunks: the last words of one are read again with the next.
    """
    for part in text_slices(texts, CHUNK_BYTES):
        own = texts.slice(part.first_row, part.rows).cast(pa.large_binary())
        yield from _cut(np.frombuffer(b"\n".join(own.to_pylist()).translate(_FOLDED), np.uint8), depth)


def _cut(data: np.ndarray, depth: int):
    at, size = 0, CHUNK_BYTES
    while at < len(data):
        part = data[at:at + size]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = (part != _SPACE) & (part != _BREAK)
        begin = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        end = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        whole = at + size >= len(data)
        if not whole and len(begin) <= depth:
            if not len(begin):
                at += size
            else:
                size *= 2
            continue
        codes, words = number_spans(part, begin, end)
        piece = np.cumsum(part == _BREAK)[begin] if len(begin) else begin
        suffixes = np.full((len(begin), depth), -1, np.int64)
        for d in range(min(depth, len(begin))):
            same = piece[d:] == piece[:len(piece) - d]
            suffixes[:len(piece) - d, d] = np.where(same, codes[d:], -1)
        if whole:
            yield words, suffixes
            return
        yield words, suffixes[:-depth]  # the last word may be cut off, and others lack their followers
        at, size = at + int(begin[-depth]), CHUNK_BYTES


def _joined(words: pa.Array, suffixes: np.ndarray) -> pa.Array:
    """The words of each row of numbers, joined by spaces."""
    columns = [words.take(pa.array(c, mask=c < 0)) for c in suffixes.T]
    return pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string()), null_handling="skip")


def _languages(batch: pa.RecordBatch):
    """The texts of each language in a batch."""
    for language in batch["language"].unique():
        yield language, batch.filter(pc.equal(batch["language"], language))["text"]


def _among(values: pa.Array, heavy: set[str]) -> np.ndarray:
    found = pc.is_in(values, pa.array(sorted(heavy), pa.large_string()))
    return found.to_numpy(zero_copy_only=False)


def _count_prefixes(texts: DataFrame, length: int, depth: int, heavy: dict[str, set[str]]) -> DataFrame:
    """``language, phrase, n, bytes`` of the prefixes of a length that extend a heavy one, or of all words."""
    def count(batches):
        for batch in batches:
            for language, own in _languages(batch):
                known = heavy.get(language.as_py(), set())
                if length > 1 and not known:
                    continue
                for words, suffixes in _chunks(own, depth):
                    sizes = np.append(pc.binary_length(words).to_numpy().astype(np.int64) + 1, 0)
                    if length > 1:
                        fits = suffixes[:, length - 1] >= 0
                        suffixes = suffixes[fits]
                        suffixes = suffixes[_among(_joined(words, suffixes[:, :length - 1]), known)]
                    if not len(suffixes):
                        continue
                    table = pa.table({**{f"w{d}": suffixes[:, d] for d in range(length)},
                                      "bytes": sizes[suffixes].sum(1)})
                    table = table.group_by([f"w{d}" for d in range(length)], use_threads=False).aggregate(
                        [("bytes", "sum"), ("bytes", "count")])
                    prefixes = np.stack([table[f"w{d}"].to_numpy() for d in range(length)], 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(language, len(prefixes)), _joined(words, prefixes).cast(pa.string()),
                         table["bytes_count"].combine_chunks(), table["bytes_sum"].combine_chunks()],
                        ["language", "phrase", "n", "bytes"])
        give_back_memory()

    counted = texts.mapInArrow(count, "language string, phrase string, n long, bytes long")
    counted = counted.groupBy("language", "phrase").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    return write_table(counted, new_folder(texts.sparkSession, "phrase-prefixes"))


def _deal_suffixes(texts: DataFrame, depth: int, heavy: list[dict[str, set[str]]], groups: int) -> DataFrame:
    """Distinct suffixes of each chunk with their counts, one row per language and group.

    A suffix belongs to the group of its shortest prefix that is not heavy.
    """
    def deal(batches):
        for batch in batches:
            for language, own in _languages(batch):
                known = [h.get(language.as_py(), set()) for h in heavy]
                for words, suffixes in _chunks(own, depth):
                    columns = [f"w{d}" for d in range(depth)]
                    table = pa.table({c: suffixes[:, d] for d, c in enumerate(columns)})
                    table = table.group_by(columns, use_threads=False).aggregate([([], "count_all")])
                    suffixes = np.stack([table[c].to_numpy() for c in columns], 1)
                    marks = np.fromiter((zlib.crc32(w) for w in words.cast(pa.large_binary()).to_pylist()),
                                        np.uint64, len(words))
                    code, open_ = np.zeros(len(suffixes), np.uint64), np.arange(len(suffixes))
                    for d in range(depth):
                        open_ = open_[suffixes[open_, d] >= 0]
                        code[open_] = code[open_] * np.uint64(0x9E3779B97F4A7C15) + marks[suffixes[open_, d]]
                        if d + 1 == depth or not known[d]:
                            break
                        open_ = open_[_among(_joined(words, suffixes[open_, :d + 1]), known[d])]
                    group = (code ^ (code >> np.uint64(29))) % np.uint64(groups)
                    order = np.argsort(group, kind="stable")
                    group = group[order]
                    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
                    offsets = np.append(first, len(group))
                    lines = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), _joined(words, suffixes[order]))
                    counts = table["count_all"].to_numpy()[order]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(language, len(first)), pa.array(group[first].astype(np.int64)),
                         pc.binary_join(lines, pa.scalar("\n", pa.large_string())).cast(pa.string()),
                         pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(counts))],
                        ["language", "subtree", "suffixes", "counts"])
        give_back_memory()

    return texts.mapInArrow(deal, "language string, subtree long, suffixes string, counts array<long>")


def _grow(depth: int, min_count: int):
    """A function that builds one group's part of the suffix tree and returns its frequent nodes."""
    def grow(table: pa.Table) -> pa.Table:
        lines = pc.list_flatten(pc.split_pattern(table["suffixes"].cast(pa.large_string()), "\n"))
        counts = pc.list_flatten(table["counts"]).to_numpy()
        split = pc.split_pattern(lines, " ").combine_chunks()
        if isinstance(split, pa.ChunkedArray):
            split = pa.concat_arrays(split.chunks)
        sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
        named = split.flatten().dictionary_encode()
        codes, words = named.indices.to_numpy().astype(np.int64), named.dictionary
        starts = np.cumsum(sizes) - sizes
        leaves, node = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
        phrases, totals = [], []
        for level in range(depth):
            longer = sizes[leaves] > level
            leaves, node = leaves[longer], node[longer]
            if not len(leaves):
                break
            child, _ = pd.factorize(node * len(words) + codes[starts[leaves] + level])
            n = np.zeros(int(child.max()) + 1, np.int64)
            np.add.at(n, child, counts[leaves])
            often = n >= min_count
            leaf = np.zeros(len(n), np.int64)
            leaf[child] = leaves
            places = starts[leaf[often]][:, None] + np.arange(level + 1)
            phrases.append(_joined(words, codes[places]))
            totals.append(n[often])
            node, leaves = child[often[child]], leaves[often[child]]
        phrase = pa.concat_arrays(phrases).cast(pa.string())
        found = pa.table({"language": pa.repeat(table["language"][0], len(phrase)), "phrase": phrase,
                          "n": np.concatenate(totals)})
        del table, lines, split, named, codes, node, leaves
        give_back_memory()
        return found

    return grow


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, text: str = "text",
                  language: str = "lang", group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, DataFrame]:
    """How often each phrase of up to ``max_words`` words occurs in each language.

    Returns two written tables: ``language, phrase, n`` of the phrases with ``min_count`` or more
    occurrences, and ``language, n_words``.  A-Z are lower-cased.  Phrases do not reach across
    ``. , ; : ! ?`` or the ends of lines and texts; overlapping occurrences all count.  Null and empty
    texts have no words, and a null language is called ``und``.
    """
    spark = docs.sparkSession
    texts = docs.where(F.length(text) > 0).select(
        F.coalesce(F.col(language).cast("string"), F.lit(NO_LANGUAGE)).alias("language"), F.col(text).alias("text"))
    prefixes = _count_prefixes(texts, 1, max_words, {})
    sizes = write_table(prefixes.groupBy("language").agg(F.sum("n").alias("n_words"), F.sum("bytes").alias("bytes")),
                        new_folder(spark, "phrase-languages"))
    heavy, counted = [], []
    for length in range(1, max_words):
        if length > 1:
            if not heavy[-1]:
                break
            prefixes = _count_prefixes(texts, length, max_words, heavy[-1])
        over = prefixes.where(F.col("bytes") > group_bytes).select("language", "phrase", "n")
        counted.append(over)
        named: dict[str, set[str]] = {}
        for row in over.collect():
            named.setdefault(row.language, set()).add(row.phrase)
        heavy.append(named)
    heavy += [{}] * (max_words - len(heavy))
    groups = 1 + 2 * (sizes.agg(F.sum("bytes")).first()[0] or 0) // group_bytes
    dealt = _deal_suffixes(texts, max_words, heavy, groups)
    nodes = dealt.groupBy("language", "subtree").applyInArrow(
        _grow(max_words, min_count), "language string, phrase string, n long")
    for over in counted:  # a heavy prefix is spread over several groups; its total is known from the first step
        nodes = nodes.join(over, ["language", "phrase"], "left_anti").unionByName(over.where(F.col("n") >= min_count))
    return write_table(nodes, new_folder(spark, "phrases")), sizes.select("language", "n_words")


def find_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, text: str = "text",
                      language: str = "lang", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The ``top`` collocations of each language, by how well their words hold together.

    A phrase of ``a`` occurrences, cut into parts with ``l`` and ``r`` occurrences, scores a*a / (l*r) in
    millionths, rounded down; the lowest-scoring cut counts, and the first of equal ones.  Phrases that
    mostly stand inside one longer phrase (half of the time or more) are left out.  Equal scores are
    ranked by ``a``, then by phrase.  Columns: ``language, rank, phrase, a, l, r, n, score``, where ``n``
    counts the words of the language.  See :func:`count_phrases` for how texts are read.
    """
    phrases, languages = count_phrases(docs, max_words, min_count, text, language, group_bytes)
    found = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), k ->
        transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    inside = found.where(F.size("words") > 2).select("language", F.explode(inner).alias("phrase"), "n").groupBy(
        "language", "phrase").agg(F.max("n").alias("longer"))
    alone = found.join(inside, ["language", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("n")))
    part = phrases.select("language", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = (alone.select("language", "phrase", F.col("n").alias("a"), "words",
                         F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .select("language", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
                    F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"))
            .join(part.withColumnsRenamed({"part": "first", "times": "l"}), ["language", "first"])
            .join(part.withColumnsRenamed({"part": "rest", "times": "r"}), ["language", "rest"]))
    exact = {c: f"CAST({c} AS DECIMAL(38, 0))" for c in "alr"}
    score = F.expr(f"({_SCALE} * {exact['a']} * {exact['a']}) DIV ({exact['l']} * {exact['r']})")
    scored = (cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("language", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(_SPLIT_RANKS))
    best = scored.withColumn("share", share)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("language", "share").orderBy(*order)))
    best = best.where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order)))
    return best.where(F.col("rank") <= top).join(languages, "language").select(
        "language", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
