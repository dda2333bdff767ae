"""Operators that prepare a text corpus for training language models.

Inputs need a ``text`` column and, for operators that compare or order documents, an integer ``doc_id``.
Other columns pass through unchanged, unless overwritten by an output column of the same name.
"""
