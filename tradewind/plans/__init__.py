"""Jobs: each reads the tables it needs from a table folder and returns a DataFrame.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the
``<name>.parquet`` tables, plus keyword parameters with the defaults a
dashboard or pipeline uses.
"""
