"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and file formats.

The operators take a DataFrame of documents with at least ``doc_id`` (an integer) and ``text``. Nothing else in
the library depends on this package.
"""
