"""Operators that prepare large text collections for language-model training.

Every operator takes and returns DataFrames and works on whole texts.  None
of the market-data packages imports this one.
"""
