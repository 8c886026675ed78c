"""Operations on text corpora: clean, filter, format, encode, score and search.

Every module takes DataFrames and column names and returns DataFrames; the
corpus tables can be of any size.  ``jobs`` applies the operations to a folder
of tables.
"""
