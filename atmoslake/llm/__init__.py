"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or conversations):
``DataFrame`` in, ``DataFrame`` out, for tables larger than any one machine.
``queries`` applies them with production settings to a folder of stored tables.
"""
