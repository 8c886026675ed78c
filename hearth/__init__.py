"""hearth: turn landed batches of house-sale records into keyed tables,
change history and training sets, entirely on Spark DataFrames.

Modules
-------
functions  column expressions (number parsing, missing tokens, label forms)
sources    readers and writers (tables, CSV landing folders, batches)
operators  DataFrame -> DataFrame building blocks (merge, change rows,
           snapshots, sampling, statistics, features, reports)
plans      jobs that read a folder of tables and run one task end to end
streaming  Structured Streaming jobs (history copy, landing ingest)
"""

__version__ = "0.1.0"
