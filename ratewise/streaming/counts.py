"""Running count of ratings per movie over a stream of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.sources.tables import RATINGS_SCHEMA
from ratewise.streaming.ingest import StreamPaths


def read_rating_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_movie_counts(ratings: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Maintain ``movie_id, n`` in the stream's state store; no watermark, so late rows always count.

    Each batch appends the totals it changed, tagged with the batch id.  A
    replayed batch appends the same totals again, which the reader ignores
    because it keeps the largest total per movie: counts only grow.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("append").parquet(paths.sink)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest count of every movie the stream has seen."""
    return spark.read.parquet(paths.sink).groupBy("movie_id").agg(F.max("n").alias("n"))
