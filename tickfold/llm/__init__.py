"""Operators that prepare a text corpus for training language models.

No other part of the library imports this package. Its operators follow three conventions:

- Operators that add columns preserve all input rows and columns, except that an added column
  replaces an input column of the same name.
- Texts are never truncated, and null is treated as an empty string. When extracting words or
  spans, invalid UTF-8 bytes are treated as U+FFFD.
- Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
"""
