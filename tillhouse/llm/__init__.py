"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator reads ``doc_id`` and ``text`` and follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces a result, including duplicates and rows with a null ``doc_id``.
- Other columns may have any name. Output columns overwrite input columns with the same name.
- Empty input produces an empty result with the same output schema.

Intermediate results are materialized as tables in ``spark.checkpoint.dir``, so losing an executor
only requires retrying its running tasks. Nothing else in the library imports this package.
"""
