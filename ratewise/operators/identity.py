"""Row identity for tables that have none.

A ratings export has no row id and holds exact repeats.  Each row gets an
occurrence number among its identical copies, so the four fields plus that
number identify it whatever the file splitting or partitioning.  Identical
rows are indistinguishable, so which copy receives which number does not
matter: the numbered multiset is always the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import row_id

RATING_FIELDS = ["user_id", "movie_id", "rating", "rated_at"]

# SQL for the id of a numbered rating, the same text as that of ``row_id``.
RATING_ID = "concat_ws(':', " + ", ".join(f"coalesce(CAST({c} AS STRING), '')" for c in [*RATING_FIELDS, "occurrence"]) + ")"

# Copies expanded by one generator row.  Larger copy groups are cut into
# chunks of this many copies and spread over tasks before expansion.
COPY_CHUNK = 1 << 20


def number_copies(df: DataFrame, cols: Sequence[str], chunk: int = COPY_CHUNK) -> DataFrame:
    """Return ``cols`` plus ``occurrence`` (1, 2, ...) among identical rows.

    Identical rows are counted with a partial (map-side) aggregate; nulls
    compare equal.  Counts up to ``chunk`` expand in place.  A bigger copy
    group is first cut into chunks that are shuffled apart, so no task has
    to expand a group holding a large share of the table.
    """
    cols = list(cols)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    small = counted.where(F.col("_copies") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias("occurrence")
    )
    big = (
        counted.where(F.col("_copies") > chunk)
        .select(*cols, "_copies",
                F.explode(F.sequence(F.lit(0).cast("bigint"),
                                     F.floor((F.col("_copies") - 1) / chunk).cast("bigint"))).alias("_chunk"))
        .repartition(*cols, "_chunk")
        .select(*cols, F.explode(F.sequence(
            F.col("_chunk") * chunk + 1,
            F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk))).alias("occurrence"))
    )
    return small.unionByName(big)


def with_rating_ids(ratings: DataFrame) -> DataFrame:
    """Ratings with ``rating_id``: ``user:movie:rating:rated_at:occurrence``."""
    numbered = number_copies(ratings, RATING_FIELDS)
    return numbered.select(
        row_id("user_id", "movie_id", "rating", "rated_at", "occurrence").alias("rating_id"),
        *RATING_FIELDS,
    )
