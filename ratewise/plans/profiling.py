"""Profiling jobs: sizes, counts, group means, intervals, histograms, samples, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import release_year
from ratewise.operators import core, profile
from ratewise.operators.enrich import orphans
from ratewise.plans.common import observations
from ratewise.session import stored_keys
from ratewise.sources.tables import read_movies, read_ratings

ACTIVE_USER_MIN_RATINGS = 100
SAMPLE_SEED = 1


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users and movies, total ratings and ratings per user."""
    return profile.summary(read_ratings(spark, folder))


def approx_dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct users and movies (1% relative error target) and exact rows."""
    return profile.approx_summary(read_ratings(spark, folder))


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every user who rated anything."""
    return read_ratings(spark, folder).select("user_id").distinct()


def global_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of all non-null ratings and how many entered it."""
    rated = profile.rated(read_ratings(spark, folder))
    return rated.agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n"))


def movie_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and count of each rated movie, catalogued or not."""
    rated = profile.rated(read_ratings(spark, folder))
    return profile.group_means(rated, "movie_id").select("movie_id", "avg_rating", "n")


def active_user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of users with at least 100 rows (null ratings count and are returned)."""
    ratings = read_ratings(spark, folder)
    return profile.rows_of_frequent_keys(ratings, "user_id", ACTIVE_USER_MIN_RATINGS).select(
        "user_id", "movie_id", "rating", "rated_at")


def active_user_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of each user with at least 100 non-null ratings."""
    rated = profile.rated(read_ratings(spark, folder))
    return profile.group_means(rated, "user_id", ACTIVE_USER_MIN_RATINGS).select(
        "user_id", "avg_rating", "n")


def rating_counts_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_counts(read_ratings(spark, folder), "movie_id")


def rating_counts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_counts(read_ratings(spark, folder), "user_id")


def rating_counts_per_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact genre string; ratings of uncatalogued movies share the null group."""
    return profile.group_counts(observations(spark, folder), "genres")


def rating_counts_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_counts(observations(spark, folder), "release_year")


def genre_mean_intervals(spark: SparkSession, folder: str) -> DataFrame:
    rated = profile.rated(observations(spark, folder))
    return profile.mean_intervals(rated, "genres")


def year_mean_intervals(spark: SparkSession, folder: str) -> DataFrame:
    rated = profile.rated(observations(spark, folder))
    return profile.mean_intervals(rated, "release_year")


def genre_rank_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    rated = profile.rated(observations(spark, folder))
    return profile.rank_by_mean(rated, "genres").select(
        "genres", "avg_rating", "n", F.col("rank").cast("int").alias("rank"))


def movie_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Movie means in bins of width 1, with the overall mean rating on every row."""
    means = stored_keys(profile.group_means(profile.rated(read_ratings(spark, folder)), "movie_id"))
    mean = means.agg(F.sum(F.col("avg_rating") * F.col("n")) / F.sum("n")).first()[0]
    hist = profile.histogram_by_width(means, "avg_rating", 1.0)
    return hist.withColumn("mean_rating", F.lit(mean).cast("double"))


def active_user_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Means of users with at least 100 non-null ratings, in 30 bins."""
    rated = profile.rated(read_ratings(spark, folder))
    means = profile.group_means(rated, "user_id", ACTIVE_USER_MIN_RATINGS)
    return profile.histogram_by_bins(stored_keys(means), "avg_rating", 30)


def movie_support_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.support_histogram(read_ratings(spark, folder), "movie_id")


def user_support_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.support_histogram(read_ratings(spark, folder), "user_id")


def genre_support_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.support_histogram(observations(spark, folder), "genres")


def year_support_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.support_histogram(observations(spark, folder), "release_year")


def approx_rating_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_quartiles(read_ratings(spark, folder))


def ratings_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    return profile.quality_check(read_ratings(spark, folder), read_movies(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of movies missing from the catalogue."""
    return orphans(read_ratings(spark, folder), read_movies(spark, folder))


def repeated_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return profile.repeated_rows(read_ratings(spark, folder))


def build_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis table: every rating with its movie's title, genres and release year."""
    return observations(spark, folder)


def release_year_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    movies = read_movies(spark, folder)
    return movies.select("movie_id", release_year("title").alias("release_year"))


def preview_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The six catalogue rows with the smallest ids."""
    movies = read_movies(spark, folder)
    return movies.orderBy("movie_id").limit(6).select(
        "movie_id", "title", "genres", release_year("title").alias("release_year"))


def sample_users(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded uniform sample of 50 distinct users."""
    return profile.sample_keys(read_ratings(spark, folder), "user_id", 50, SAMPLE_SEED, "users")


def sparsity_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Presence grid of 50 sampled users against 50 sampled movies they rated."""
    return profile.presence_grid(read_ratings(spark, folder), 50, 50, SAMPLE_SEED)


def presence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The sparsity sample as a user by movie matrix: 1 where rated, null elsewhere."""
    return profile.presence_matrix(profile.presence_grid(read_ratings(spark, folder), 50, 50, SAMPLE_SEED))


def dense_core(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Ratings of users and movies that still have ``k`` ratings once all the others are gone."""
    return core.dense_core(read_ratings(spark, folder), k)
