"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents, pages or chat
logs.  Nothing else in the package depends on this one.

Common rules: a null text counts as an empty one; repeated rows are each
judged by themselves; an empty table gives an empty result; and an input column
that has the name of a result column is replaced by it.
"""
