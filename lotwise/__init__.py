"""lotwise: tables, price models and their operation for a used-car marketplace, on Spark.

The package turns raw listing exports into bronze, silver and gold tables, builds
keyed feature tables, trains and explains price models with Spark ML, scores them
in batch and streaming jobs, and answers questions about the model registry
(versions, stage moves, webhook deliveries, search trials) as DataFrame queries.

Layout:
  functions/  column expressions (parsing, hashing, payload decoding)
  sources/    readers and writers: landed files, CSV, workbooks, Parquet, catalog
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs over a folder of tables, one function per job
  streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
