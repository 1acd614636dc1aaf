"""Jobs: each reads the input tables of a folder, chains operators and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters whose defaults are the
production settings.  Jobs that write tables put them under the session's shared work
root (``spark.checkpoint.dir``), in a folder of their own per run.
"""
