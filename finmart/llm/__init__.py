"""Operators for preparing text corpora that train language models.

Each module holds one operator over DataFrames; `finmart.llm.queries` runs them on a folder of
Parquet tables. Nothing else in the library imports this package.
"""
