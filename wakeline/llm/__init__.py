"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its operators share these conventions:

- They take DataFrames and pass extra columns through. An output column overwrites any input column
  with the same name; no other names are reserved.
- A *word* is a run of characters other than ASCII whitespace, unless an operator says otherwise.
- A *span* has a zero-based `start` and an exclusive `end`.
- Texts are processed whole. Time and memory are linear in the text length.
- Results do not depend on the order or the partitioning of the input.

`queries` applies the operators to the tables in a data directory.
"""
