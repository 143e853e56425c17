"""Operators that prepare text for training language models, as Spark jobs.

Each module holds one operator: a function on DataFrames with its own general
interface, and a thin query ``(spark, data_dir)`` over the tables of a folder.
Nothing else in the library imports this package.
"""
