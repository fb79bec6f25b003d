"""Jobs over a folder of landed tables, each ``job(spark, tables_folder) -> DataFrame``.

A tables folder holds the landed inputs as ``<name>.parquet``. Jobs that
publish or write (topics, tables, cursors, checkpoints) do so under a fresh
folder below the session's ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""
