"""Preparing text corpora for training language models, as Spark jobs over document tables.

Each module is one operator with a general interface on DataFrames; ``queries`` binds
them to a folder of tables. Nothing outside this subpackage imports it.
"""
