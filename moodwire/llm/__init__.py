"""Prepare a corpus of documents for training a language model.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Each
module ends with a job that applies its operator to the ``documents`` table in a data directory.

If the input has duplicate column names, operators read the first occurrence. Operators that pass
input columns through add a suffix to later occurrences: ``name_2``, ``name_3`` and so on.
"""
