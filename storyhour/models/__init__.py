"""Statistical and machine learning models for books, readers and branches.

Models with one parameter per word, child or branch grow with the data, so they are represented as
tables, fitted with aggregations and applied with joins. Fixed-size models use MLlib.
"""
