"""Recommendation jobs: the best unseen movies per user, and how often such advice would have been followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.effects import AdditiveEffectsModel, fit_additive_effects, join_nullable_key
from ratewise.operators.quantiles import exact_quantiles
from ratewise.operators.ranking import first_unseen, number_rows
from ratewise.plans.common import attributes, run_name
from ratewise.plans.modelling import fit_on_all_ratings
from ratewise.session import new_folder, workspace, write_table
from ratewise.sources.tables import read_movies, read_ratings

RECOMMENDATIONS = 10
TEST_SHARE = 0.1


def movie_scores(model: AdditiveEffectsModel, movies: DataFrame) -> DataFrame:
    """``movies`` that have a movie effect, with ``score``: all parts of a prediction but the user's.

    A user's effect is the same for every movie, so this one order ranks the movies for everybody.
    """
    out = movies.join(model.effects["movie"].select("movie_id", F.col("effect").alias("b_movie")), "movie_id")
    out = out.join(model.attributes.select("movie_id", "genres", "release_year"), "movie_id")
    out = join_nullable_key(out, model.effects["genres"], "genres", "b_genres")
    out = join_nullable_key(out, model.effects["year"], "release_year", "b_year")
    score = F.lit(model.mu) + F.col("b_movie") + F.col("b_genres") + F.col("b_year")
    return out.select(*movies.columns, score.alias("score"))


def best_first(scored: DataFrame) -> DataFrame:
    """``scored`` with ``place``: by descending score, equal to nine decimals by movie id."""
    return number_rows(scored, [F.round("score", 9).desc(), F.asc("movie_id")])


def recommend_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ten movies with the highest predicted ratings that they have not rated."""
    model = fit_on_all_ratings(spark, folder)
    ranking = best_first(movie_scores(model, read_movies(spark, folder).select("movie_id", "title")))
    users = model.effects["user"].select("user_id", F.col("effect").alias("b_user"))
    picks = first_unseen(ranking, read_ratings(spark, folder), users, RECOMMENDATIONS)
    return picks.join(users, "user_id").select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title",
                                               (F.col("score") + F.col("b_user")).alias("prediction"))


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations from the earlier ratings that users followed later, by model and by popularity.

    The latest tenth of the ratings is the test part.  Users found in both parts get ten movies from
    each ranking; a hit is one that they rated in the test part.
    """
    ws, run = workspace(spark), run_name("recommendation-backtest", folder)
    rows = read_ratings(spark, folder).where("rating IS NOT NULL AND rated_at IS NOT NULL")
    cut = exact_quantiles(rows, "rated_at", [1 - TEST_SHARE])
    late = F.col("rated_at") > F.lit(cut[0] if cut else 0.0)
    train, test = rows.where(~late).drop("rated_at"), rows.where(late).select("user_id", "movie_id").distinct()
    test = write_table(test, new_folder(spark, "later-ratings"))
    model = fit_additive_effects(train, attributes(spark, folder), ws, f"{run}/model")
    users = write_table(model.effects["user"].select("user_id").join(test.select("user_id").distinct(), "user_id"),
                        new_folder(spark, "returning-users"))
    movies = read_movies(spark, folder).select("movie_id")
    popular = movies.join(model.effects["movie"].select("movie_id", F.col("n").cast("double").alias("score")), "movie_id")
    n_users, found = users.count(), None
    for name, scored in (("model", movie_scores(model, movies)), ("popular", popular)):
        picks = first_unseen(best_first(scored), train, users, RECOMMENDATIONS)
        hits = picks.join(test.withColumn("hit", F.lit(1)), ["user_id", "movie_id"], "left")
        counted = hits.agg(F.count("*").alias("recommended"), F.count("hit").alias("hits")).select(
            F.lit(name).alias("ranking"), F.lit(n_users).cast("long").alias("users"), "recommended", "hits")
        found = counted if found is None else found.unionByName(counted)
    return found
