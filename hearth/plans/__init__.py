"""Jobs: each reads a folder of tables (``tables_dir``) and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **parameters)``; the
parameters have the defaults a production run uses.
"""
