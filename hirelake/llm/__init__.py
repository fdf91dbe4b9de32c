"""Text corpus preprocessing for language model training: filtering, deduplication, tokenisation and packing.

Nothing else in the library depends on this package. :mod:`hirelake.llm.queries` applies each operator to a directory
of corpus tables.
"""
