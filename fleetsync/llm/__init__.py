"""Preparing text for training language models.

Each module holds one operation on a table of documents or web pages: main
text extraction, licence lookup, token files, quality scores, exact, near and
passage duplicates, source mixing, benchmark leaks and token counts.

Conventions: a NULL text is an empty text, columns an operation does not need
may be absent or NULL, extra columns are ignored unless it says otherwise, and
an empty table gives an empty result with the same columns.
"""
