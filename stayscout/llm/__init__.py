"""Text corpus preparation for language model training: filter, deduplicate, tokenize and pack.

Nothing else in the library depends on this package. See ``README.md`` in this directory for the
operators, and :mod:`stayscout.llm.documents` for their shared edge-case handling.
"""
