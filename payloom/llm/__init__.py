"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Both are nullable, and duplicate
rows are allowed. Other columns never affect the result, regardless of their names. Operators that return the
documents pass these columns through, overwriting any whose name collides with a column the operator adds.
"""
