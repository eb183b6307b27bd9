"""Named jobs over a folder of input tables.

Each job function takes ``(spark, base)``, where ``base`` is a folder holding
the input tables as ``<name>.parquet``, and returns a DataFrame.  Jobs whose
purpose is to produce a table write it below the session's work folder
(``spark.checkpoint.dir``) and return the written table.
"""
