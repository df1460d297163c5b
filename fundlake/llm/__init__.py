"""Operators that turn crawled pages and documents into training data for language models.

Spark handles partitioning and shuffles; NumPy and Arrow do the computation within tasks. Operators
that add columns preserve all rows and other columns, and overwrite columns of the same name.
"""
