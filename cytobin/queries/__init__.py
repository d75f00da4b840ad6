"""Predefined queries over a study folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job write their outputs to a new folder under `spark.checkpoint.dir`. To change
the output location or settings, call the job in `cytobin.plans` or use the command line.
"""
