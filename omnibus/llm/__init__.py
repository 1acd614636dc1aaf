"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames; :mod:`omnibus.llm.jobs` applies them to a
folder of tables.  Nothing else in the library imports this subpackage.
"""
