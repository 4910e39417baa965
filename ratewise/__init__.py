"""ratewise: rating analytics on Spark.

Ingest delimited rating and catalogue exports, profile them, draw reproducible
stratified holdouts and resamples, tune, fit and score a regularized additive
model of movie, user, genre and release-year effects, and compare the models
by RMSE.  Every step is a Spark DataFrame job; only scalars and bounded
samples ever reach the driver.
"""

__version__ = "0.1.0"
