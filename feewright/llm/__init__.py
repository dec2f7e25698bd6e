"""Operators that prepare text for training language models. Nothing else in the library imports this package.

All operators follow the same conventions:

- Null text is treated as an empty string, and input text is never truncated.
- An operator that *reports* returns the id column and its own columns, avoiding collisions with other input columns.
- An operator that *filters* or *rewrites* returns exactly the input columns, regardless of their names.
- Intermediate results are written to `spark.checkpoint.dir`, so they survive executor loss.
"""
