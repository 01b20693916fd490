"""Operators that turn a crawl of raw documents into language-model training data.

Every operator takes and returns Spark DataFrames, reads null text as empty
text, and names the columns it needs as parameters.  :mod:`tenantcut.llm.jobs`
applies each operator to the tables of one folder.
"""
