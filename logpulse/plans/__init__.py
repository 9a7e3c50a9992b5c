"""Jobs: each reads the tables it needs from a data folder and returns its result.

Every job takes ``(spark, folder)`` where ``folder`` holds the tables as
``{name}.parquet``.  Jobs that must store or stream data keep their working
files under the session's shared checkpoint folder.
"""
