"""Profiling: counts, group means with error bars, histograms, sparsity, data quality.

The tables behind the exploratory plots of a rating analysis.  Every
operator aggregates with partial (map-side) aggregation, so a movie or user
that holds a large share of the rows is combined before the shuffle.  Only
scalars (minimum, maximum, a mean) and bounded samples reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.stats import bin_edges, bin_index
from ratewise.session import stored_keys

HIST_COLUMNS = ["bin", "lower", "upper", "n"]


def rated(ratings: DataFrame) -> DataFrame:
    """Rows with a rating value; out-of-range values stay as they are."""
    return ratings.where(F.col("rating").isNotNull())


def group_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value; a null key is one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def group_means(df: DataFrame, key: str, min_count: int = 1) -> DataFrame:
    """Mean rating and row count per key, for keys with at least ``min_count`` rows."""
    out = df.groupBy(key).agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n"))
    if min_count > 1:
        out = out.where(F.col("n") >= min_count)
    return out


def mean_intervals(df: DataFrame, key: str) -> DataFrame:
    """Per key: n, mean, standard error and the mean plus or minus two standard errors.

    The sample standard deviation of a one-row group is null, and so are its
    error and bounds.
    """
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("_sd"),
    )
    se = F.col("_sd") / F.sqrt(F.col("n"))
    return stats.select(
        key, "n", "avg_rating", se.alias("se"),
        (F.col("avg_rating") - 2 * se).alias("lower"),
        (F.col("avg_rating") + 2 * se).alias("upper"),
    )


def rank_by_mean(df: DataFrame, key: str) -> DataFrame:
    """Keys ranked 1, 2, ... by ascending mean rating; ties by key, null key last.

    The window runs over the aggregated table, one row per key, whose size is
    bounded by the catalogue, not by the ratings.
    """
    means = group_means(df, key)
    order = Window.orderBy(F.col("avg_rating").asc(), F.col(key).asc_nulls_last())
    return means.select(key, "avg_rating", "n", F.row_number().over(order).alias("rank"))


def histogram_by_width(values: DataFrame, x: str, width: float) -> DataFrame:
    """Counts of ``x`` in bins of a fixed width centred on its multiples."""
    b = bin_index(F.col(x), width)
    counted = values.where(F.col(x).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    lower, upper = bin_edges(F.col("bin"), width)
    return counted.select("bin", lower.alias("lower"), upper.alias("upper"), "n")


def histogram_by_bins(values: DataFrame, x: str, bins: int) -> DataFrame:
    """Counts of ``x`` in bins of width ``(max - min) / (bins - 1)`` centred on its multiples.

    Minimum and maximum come back to the driver as two scalars.  When all
    values are equal there is one bin, 0, whose edges are that value.
    """
    present = values.where(F.col(x).isNotNull())
    lo, hi = present.agg(F.min(x), F.max(x)).first()
    if lo is None:
        return present.select(F.lit(0).cast("bigint").alias("bin"), F.lit(0.0).alias("lower"),
                              F.lit(0.0).alias("upper"), F.lit(0).cast("bigint").alias("n")).limit(0)
    if hi == lo:
        return present.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(0).cast("bigint").alias("bin"), F.lit(float(lo)).alias("lower"),
            F.lit(float(lo)).alias("upper"), "n")
    return histogram_by_width(present, x, (hi - lo) / (bins - 1))


def support_histogram(df: DataFrame, key: str, width: float = 0.15) -> DataFrame:
    """Distribution of ``log10`` of rows per key value, in bins of ``width``."""
    counts = group_counts(df, key).select(F.log10(F.col("n")).alias("x"))
    return histogram_by_width(counts, "x", width)


def frequent_keys(df: DataFrame, key: str, min_count: int) -> DataFrame:
    """Key values with at least ``min_count`` rows, with that count."""
    return group_counts(df, key).where(F.col("n") >= min_count)


def rows_of_frequent_keys(df: DataFrame, key: str, min_count: int) -> DataFrame:
    """Every row whose key has at least ``min_count`` rows.

    Counts come from a partial aggregate and return by a semi join, instead
    of a window that would put all rows of the largest group in one task.
    """
    keys = stored_keys(frequent_keys(df, key, min_count).select(key))
    return df.join(keys, key, "left_semi")


def summary(ratings: DataFrame) -> DataFrame:
    """Exact distinct users and movies, all rows, and rows per user."""
    return ratings.agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("ratings"),
    ).select("users", "movies", "ratings",
             (F.col("ratings") / F.col("users")).alias("ratings_per_user"))


def approx_summary(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sketch-based distinct users and movies (HyperLogLog++), exact row count."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("movies"),
        F.count(F.lit(1)).alias("ratings"),
    ).select("users", "movies", "ratings",
             (F.col("ratings") / F.col("users")).alias("ratings_per_user"))


def approx_quartiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Rating cut points at 0, 25, 50, 75 and 100%: exact ends, sketched middle.

    The middle three come from one Greenwald-Khanna sketch whose rank error
    is at most 1/accuracy of the row count.
    """
    r = F.col("rating")
    row = rated(ratings).agg(
        F.min(r).alias("q0"),
        F.percentile_approx(r, [0.25, 0.5, 0.75], accuracy).alias("mid"),
        F.max(r).alias("q4"),
    )
    points = F.array(
        F.struct(F.lit(0.0).alias("q"), F.col("q0").alias("value")),
        F.struct(F.lit(0.25).alias("q"), F.get("mid", 0).alias("value")),
        F.struct(F.lit(0.5).alias("q"), F.get("mid", 1).alias("value")),
        F.struct(F.lit(0.75).alias("q"), F.get("mid", 2).alias("value")),
        F.struct(F.lit(1.0).alias("q"), F.col("q4").alias("value")),
    )
    return row.select(F.explode(points).alias("p")).select("p.q", "p.value")


def repeated_rows(ratings: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies."""
    cols = ratings.columns
    return (ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def quality_check(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row counting the kinds of dirt in a ratings table.

    Two stacked aggregates (identical rows, then user-movie pairs) give all
    counts in one plan; catalogue misses are found per pair through a
    join with the catalogue's movie ids, broadcast by the planner when small.
    """
    r = F.col("rating")
    cols = ["user_id", "movie_id", "rating", "rated_at"]
    rows = ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("c")).otherwise(0))

    pairs = rows.groupBy("user_id", "movie_id").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(r.isNull()).alias("null_rating"),
        weighted(r.isNotNull() & ((r < 0.5) | (r > 5))).alias("out_of_range"),
        weighted(r.between(0.5, 5) & (r * 2 != F.floor(r * 2))).alias("off_scale"),
        weighted(F.col("rated_at").isNull()).alias("null_rated_at"),
    )
    ids = stored_keys(movies.select("movie_id").distinct()).withColumn("_known", F.lit(True))
    joined = pairs.join(ids, "movie_id", "left")
    return joined.agg(
        F.sum("rows").alias("rows"),
        F.sum("null_rating").alias("null_rating"),
        F.sum("out_of_range").alias("out_of_range"),
        F.sum("off_scale").alias("off_scale"),
        F.sum("null_rated_at").alias("null_rated_at"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeated_pairs"),
        F.sum(F.when(F.col("_known").isNull(), F.col("rows")).otherwise(0)).alias("orphan_rows"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
        "rows", "null_rating", "out_of_range", "off_scale", "null_rated_at",
        "repeated_rows", "repeated_pairs", "orphan_rows"]])


def sample_keys(df: DataFrame, key: str, n: int, seed: int, salt: str = "sample") -> DataFrame:
    """``n`` distinct key values drawn uniformly without replacement by a seeded hash.

    The order is ``md5('<seed>:<salt>:' + key)``, so the same seed and data
    give the same sample on any partitioning; a top-``n`` keeps only ``n``
    rows per task.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    order = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), F.col(key).cast("string")))
    return keys.orderBy(order, F.col(key)).limit(n)


def presence_grid(ratings: DataFrame, n_users: int = 50, n_movies: int = 50, seed: int = 1) -> DataFrame:
    """Sampled users against sampled movies they rated: 1 where rated, null elsewhere.

    Both samples are bounded, so their ids come to the driver, and the grid of
    both is left-joined to the distinct rated pairs.  Repeated ratings of a pair collapse to 1.
    """
    users = [r[0] for r in sample_keys(ratings, "user_id", n_users, seed, "users").collect()]
    theirs = ratings.where(F.col("user_id").isin(users))
    movie_ids = [r[0] for r in sample_keys(theirs, "movie_id", n_movies, seed, "movies").collect()]
    pairs = (theirs.where(F.col("movie_id").isin(movie_ids))
             .select("user_id", "movie_id").distinct().withColumn("present", F.lit(1)))
    grid = ratings.sparkSession.createDataFrame([(u, m) for u in users for m in movie_ids], "user_id bigint, movie_id bigint")
    return grid.join(pairs, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", F.col("present").cast("int").alias("present"))


def presence_matrix(grid: DataFrame) -> DataFrame:
    """The presence grid pivoted wide: one row per sampled user, one column per sampled movie.

    The pivot values are the bounded movie sample, listed explicitly so the
    pivot needs no extra pass to find them.
    """
    movie_ids = sorted(r[0] for r in grid.select("movie_id").distinct().collect())
    return (grid.groupBy("user_id").pivot("movie_id", movie_ids)
            .agg(F.max("present")).orderBy("user_id"))
