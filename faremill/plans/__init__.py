"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that publish tables also take `out_dir`, the `Warehouse` root, which defaults to a new directory
under `spark.checkpoint.dir`. `fare_job` is the end-to-end pipeline, built from `stages`.
"""
