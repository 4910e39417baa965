"""Mix the sources of a corpus to target weights, by capped water-filling.

Each source gets words in proportion to its weight, but at most ``max_epochs`` times what it has.  What
a source cannot take is dealt again to the others by weight, until no target is above its cap.  A
source then takes whole repetitions of all its documents and a seeded part of one more.

The part is cut by a draw number that depends only on the document's id and the seed: documents below
the source's cut are taken, the one at the cut gives some of its words.  The cut comes from totals of
ranges of draw numbers, which get narrower in turns, so no task ever orders a whole source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.columns import kept_names
from ratewise.operators.ranking import number_rows
from ratewise.session import new_folder, write_table

WORD = r"[^ \t\n\x0B\f\r]+"
# Draw numbers have 63 bits.  A cut is found in turns: first among the values of the upper 10 bits, then
# among the next 10 bits of that range, and last among single numbers.
_LOWER_BITS = (53, 43, 0)


def _word_count(text: str):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _draw_number(id_col: str, seed: int):
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)


def repeating_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """``source, weight``: the sources in code point order, a null one last, weigh ``weights`` in turn."""
    turn = F.array(*[F.lit(float(w)) for w in weights])
    named = number_rows(docs.select(F.col(source).alias("source")).distinct(), [F.col("source").asc_nulls_last()])
    return named.select("source", F.get(turn, (F.col("place") - 1) % len(weights)).alias("weight"))


def fill_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to a written table ``source, size, weight``.

    Each turn sums up what the sources at their cap take and shares the rest among the others; only
    those sums reach the driver.  A source without weight or words has a target of 0.
    """
    cap, level = F.col("size") * max_epochs, 0.0
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    clamped = -1
    while True:
        full = cap <= F.col("weight") * level
        row = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, cap)).alias("taken"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not row.weight:  # every source with a weight is at its cap
            return sources.withColumn("target", F.when(F.col("weight") > 0, cap).otherwise(0).cast("double"))
        if row.n <= clamped:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level))
        clamped = row.n
        level = (total - (row.taken or 0)) / row.weight


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: int = 2, seed: int = 0,
             doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How much of each source a mix takes, as a written table with one row per source.

    The mix has ``share`` times as many words as ``docs``.  ``weights`` gives ``source, weight`` once per
    source; null is a source like any other, and sources without a weight are not taken.  Columns:
    ``source, source_size, weight, target``, the number of ``whole`` repetitions, and the draw number
    ``cut`` at which a document gives the fraction ``part`` of its words.
    """
    spark = docs.sparkSession
    rows = write_table(docs.select(F.col(source).alias("source"), _draw_number(doc_id, seed).alias("draw"),
                                   _word_count(text).alias("size")), new_folder(spark, "source-sizes"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size")).alias("s")
    known = weights.select(F.col("source").alias("named"), F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    weighed = sizes.join(known, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sources = fill_targets(write_table(weighed, new_folder(spark, "source-weights")), share, max_epochs)
    words = F.round("target").cast("long")
    sources = sources.select("source", F.col("size").alias("source_size"), "weight", "target",
                             F.when(F.col("size") > 0, F.floor(words / F.col("size"))).otherwise(0).alias("whole"),
                             F.when(F.col("size") > 0, words % F.col("size")).otherwise(0).alias("rest"))
    sources = write_table(sources, new_folder(spark, "source-targets"))

    def same_source(df: DataFrame, other: DataFrame, how: str, *also: Column) -> DataFrame:
        return df.join(other.withColumnRenamed("source", "named"),
                       reduce(Column.__and__, also, F.col("source").eqNullSafe(F.col("named"))), how).drop("named")

    # For each source the range in which its running total of words passes the rest, in order of the draw.
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    near, cuts = rows, sources.select("source", "rest")
    for turn, bits in enumerate(_LOWER_BITS):
        if turn:
            wanted = cuts.select("source", F.col("range").alias("wanted"))
            inside = F.shiftright("draw", _LOWER_BITS[turn - 1]) == F.col("wanted")
            near = same_source(rows, wanted, "left_semi", inside)
        totals = near.groupBy("source", F.shiftright("draw", bits).alias("range")).agg(F.sum("size").alias("size"))
        passed = same_source(totals.withColumn("before", before), cuts.select("source", "rest"), "inner").where(
            (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
        cuts = write_table(passed.select("source", "range", "size", (F.col("rest") - F.col("before")).alias("rest")),
                           new_folder(spark, "source-cuts"))
    cuts = cuts.select("source", F.col("range").alias("cut"), (F.col("rest") / F.col("size")).alias("part"))
    return write_table(same_source(sources.drop("rest"), cuts, "left"), new_folder(spark, "mix-plan"))


def mark_mix(docs: DataFrame, plan: DataFrame, seed: int = 0, doc_id: str = "doc_id", source: str = "source",
             text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns of each document, ``size, source_size, target`` and the words ``taken``.

    ``plan`` and ``seed`` are those of :func:`plan_mix`.  A document is taken at most as often as its
    source has repetitions, rounded up.  Null and empty texts have size 0 and give nothing.  Rows with
    equal ids, and all without an id, share a draw number: at the cut each gives the same part.
    Kept columns named like one of these get ``_input`` appended.
    """
    names = [f"c{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(k).alias(n) for k, n in zip(keep, names, strict=True)], F.col(source).alias("own"),
                       _draw_number(doc_id, seed).alias("draw"), _word_count(text).alias("size"))
    size = F.col("size")
    extra = F.when(F.col("draw") < F.col("cut"), size).when(F.col("draw") == F.col("cut"), F.round(size * F.col("part")))
    added = ("size", "source_size", "target", "taken")
    marked = rows.join(plan, F.col("own").eqNullSafe(F.col("source")), "left").select(
        *names, "size", "source_size", "target",
        (size * F.col("whole") + F.coalesce(extra, F.lit(0))).cast("long").alias("taken"))
    return marked.toDF(*kept_names(keep, added), *added)


def mix_texts(docs: DataFrame, plan: DataFrame, seed: int = 0, doc_id: str = "doc_id", source: str = "source",
              text: str = "text") -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row for each repetition of a document.

    A repetition that takes only some words has the first of them, joined by single spaces.
    """
    names = [f"d{i}" for i in range(len(docs.columns))]
    own = dict(zip(docs.columns, names, strict=True))
    marked = mark_mix(docs.toDF(*names), plan, seed, own[doc_id], own[source], own[text], tuple(names))
    copies = marked.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    words = F.regexp_extract_all(F.col(own[text]), F.lit(WORD), F.lit(0))
    some = F.array_join(F.slice(words, F.lit(1), (F.col("taken") % F.col("size")).cast("int")), " ")
    whole = F.col("copy") * F.col("size") <= F.col("taken")
    return copies.withColumn(own[text], F.when(whole, F.col(own[text])).otherwise(some)).select(*names).toDF(*docs.columns)
