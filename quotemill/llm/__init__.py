"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string. Texts are processed whole, so a task's memory usage is a
  fixed overhead plus a multiple of its longest text.
- IDs may be null or duplicated. Per-document results have one row per input row, and rows with the
  same ID and text get the same result.
- Other columns are never read, regardless of name. Filters and rewriters pass them through.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
rerunning its tasks.
"""

from quotemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
