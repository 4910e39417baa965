"""Rankings of any length, and the first items of a ranking that a user has not seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import new_folder, write_table

# Bits of monotonically_increasing_id that number the rows inside a partition.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], place: str = "place") -> DataFrame:
    """Add ``place``, counted from 1 in the given order, without bringing all rows to one task.

    The rows are sorted in ranges and written; then each range starts where the ones before it end.  The
    order should be total, or rows that tie may trade places in another run.
    """
    ranged = write_table(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()),
                         new_folder(df.sparkSession, "sorted"))
    part = F.shiftright("_at", _ROW_BITS).alias("_part")
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ranged.withColumn("_part", part).join(parts, "_part").select(
        *df.columns, (F.col("_before") + inside + 1).alias(place))


def first_unseen(ranking: DataFrame, seen: DataFrame, users: DataFrame, k: int, user: str = "user_id",
                 item: str = "movie_id") -> DataFrame:
    """``user, rank`` and the columns of ``ranking``: each user's first ``k`` ranked items that they have not seen.

    ``ranking`` is one order for all users, numbered by ``place`` from 1, ``seen`` has user-item pairs in
    any number, and ``users`` one row per user.  Users and items are never crossed: before the n-th
    unseen item stand n - 1 unseen ones and the seen ones that follow fewer than n unseen ones.  Counting
    those gives the item's place.
    """
    ranking = write_table(ranking, new_folder(ranking.sparkSession, "ranking"))
    met = seen.select(user, item).distinct().join(ranking.select(item, "place"), item)
    order = F.row_number().over(Window.partitionBy(user).orderBy("place"))
    unseen_before = met.select(user, (F.col("place") - order).alias("_unseen")).where(F.col("_unseen") < k)
    skipped = unseen_before.groupBy(user).agg(
        F.array(*[F.count_if(F.col("_unseen") < n) for n in range(1, k + 1)]).alias("_skipped"))
    none = F.array_repeat(F.lit(0).cast("long"), k)
    places = users.select(user).join(skipped, user, "left").select(
        user, F.posexplode(F.coalesce("_skipped", none)).alias("_n", "_seen"))
    return places.select(user, (F.col("_n") + 1).alias("rank"), (F.col("_n") + 1 + F.col("_seen")).alias("place")).join(
        ranking, "place").drop("place")
