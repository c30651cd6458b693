"""Operators that prepare a corpus for training language models. Nothing else in the library depends on them.

Documents are rows with ``doc_id`` and ``text`` columns; null text is always treated as empty. Operators that add
columns preserve all input rows and columns, overwriting any input column with the same name as an output column.
"""
