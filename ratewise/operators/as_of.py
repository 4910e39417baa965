"""What was known at a moment: totals of all earlier events per key, for any number of moments.

A running total over all events of one key would put a popular movie in a single task.  Events are first
added up per day.  A moment's total is then that of the days before plus that of the earlier seconds of its
day, and no ordered group has more rows than a day has seconds or the data has days.  Only events of a key's
days with moments are looked at by the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import stored_keys

DAY = 86_400


def totals_before(events: DataFrame, moments: DataFrame, key: str, value: str, second: str = "second") -> DataFrame:
    """``key, second, n, total``: number and sum of each key's events strictly before each distinct moment.

    ``events`` has ``key``, epoch seconds and a value, ``moments`` has ``key`` and epoch seconds, and none of
    them may be null.  Without earlier events ``n`` is 0 and ``total`` null.
    """
    day = F.floor(F.col(second) / DAY).alias("_day")
    wanted = stored_keys(moments.select(key, second, day).distinct())
    rows = events.select(key, second, day, F.lit(1).cast("long").alias("n"), F.col(value).alias("total"))

    def added_up(some: DataFrame, *by: str) -> DataFrame:
        both = some.select(*by, "n", "total").unionByName(wanted.select(*by), allowMissingColumns=True)
        return both.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.count_if(F.col("n").isNull()).alias("_wanted"))

    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = added_up(rows, key, "_day").withColumns({"_day_n": F.sum("n").over(before), "_day_total": F.sum("total").over(before)})
    days = stored_keys(days.where("_wanted > 0").select(key, "_day", "_day_n", "_day_total"))
    earlier = Window.partitionBy(key, "_day").orderBy(second).rowsBetween(Window.unboundedPreceding, -1)
    inside = added_up(rows.join(days, [key, "_day"], "left_semi"), key, "_day", second).withColumns(
        {"_n": F.sum("n").over(earlier), "_total": F.sum("total").over(earlier)}).where("_wanted > 0")
    n = F.coalesce("_n", F.lit(0)) + F.coalesce("_day_n", F.lit(0))
    total = F.when(n > 0, F.coalesce("_total", F.lit(0.0)) + F.coalesce("_day_total", F.lit(0.0)))
    return inside.join(days, [key, "_day"]).select(key, second, n.alias("n"), total.alias("total"))
