"""Preparation of text corpora for language-model training.

One module per operator; ``jobs`` applies each to a lake's tables. The
functions that run inside Spark tasks are shipped by value, so executors need
numpy, pyarrow and the tokenizer libraries but no install of this package.
"""
