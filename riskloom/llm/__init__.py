"""Operators that turn a document table into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- null or duplicate ``doc_id`` values are passed through, and duplicate rows produce output for each occurrence;
- empty input produces an empty result with the usual schema;
- extra columns are ignored regardless of their names. Operators that return full rows preserve them unchanged.

Token ids are packed into a single binary value of little-endian unsigned 32-bit integers, which ``numpy.frombuffer``
can read without copying. No other part of the library imports this package.
"""
