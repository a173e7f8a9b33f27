"""Text preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Operators read only their documented columns (``doc_id``, ``text``, ``source``, ...), so additional columns
may have any name. Null text is treated as empty, and words are delimited by ASCII whitespace.
"""
