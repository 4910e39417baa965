"""Jobs: each public function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the rating service's tables as ``<name>.parquet``.  Jobs
that must keep what they computed (splits, models, snapshots, stream state)
write it to the application's workspace below ``spark.checkpoint.dir``.
"""
