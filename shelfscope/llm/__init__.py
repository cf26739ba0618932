"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame;
:mod:`shelfscope.llm.jobs` applies them to a folder of tables.  Nothing else
in the library imports this subpackage.
"""
