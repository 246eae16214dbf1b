"""Operators for preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (an id column and a text column, any other
columns beside them) and is built for corpora far larger than any one machine: nothing
that grows with the corpus passes through the driver, a task or a broadcast.
"""
