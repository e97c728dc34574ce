"""Operators that turn raw web documents into language-model training data.

Every operator takes a DataFrame and column names, selects the columns it
needs first (so extra columns of any name do no harm) and returns a
DataFrame. ``queries`` applies each of them to a folder's ``documents``.
"""
