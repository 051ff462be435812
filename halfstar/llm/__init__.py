"""Operators that turn raw text into training data for language models.

Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise, they
preserve all input rows and columns, and their output columns overwrite any with the same name.
Nothing outside this subpackage depends on it.
"""
