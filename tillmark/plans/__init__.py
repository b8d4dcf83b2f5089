"""Runnable jobs and reports.

Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write tables also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Reports that read a mart take the `marts_dir` written by the ETL, and build
the mart first if it is omitted.
"""
