"""Row-level expressions shared by batch and streaming jobs.

Every function takes Spark SQL expression strings and returns one for use in ``selectExpr``,
``where`` or ``pyspark.sql.functions.expr``. All of them compile to built-in Spark functions.
"""
