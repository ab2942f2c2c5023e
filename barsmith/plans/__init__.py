"""Complete jobs: each reads the landed tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` and keyword parameters; the defaults are
the standard report settings. Jobs that write (stores, quarantine tables,
topic folders, stream checkpoints) put their files in a fresh folder below the
shared work root named by ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""
