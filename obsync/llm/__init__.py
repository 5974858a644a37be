"""Text corpus preprocessing for language model training.

The operators take documents: rows with an integer ``doc_id`` and a ``text`` column. Other columns never affect the
result, regardless of their names. Each operator documents how it handles null, empty and duplicate rows.
"""
