"""Operators for preparing text corpora: cleaning, deduplication, extraction, search and mixing.

Every operator takes DataFrames and returns a DataFrame. It reads only the columns it names, so a
table may carry any others, also under the names that the operator returns.
"""
