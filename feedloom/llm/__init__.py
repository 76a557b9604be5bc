"""Prepare web pages and documents as training data for language models.

Operators take and return DataFrames. Those that add columns preserve all input rows and columns, but overwrite
existing columns of the same name. ``queries`` applies each operator to the tables in a data directory.
"""
