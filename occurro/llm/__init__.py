"""Operators that prepare large text collections for language-model training.

Each module holds one operator with a general interface; `queries` applies them
to the `documents` table of a data folder.
"""
