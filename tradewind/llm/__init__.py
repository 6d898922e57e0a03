"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function on DataFrames or columns with its
own parameters, and a job that applies it to a folder of Parquet tables.
Nothing outside this package imports it.
"""
