"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer `doc_id` and a string `text`, and share these conventions:

- Words are delimited by ASCII whitespace (space, tab, line breaks, form feed).
- A null text has no words. Texts are never truncated; a task holds a few megabytes of text in memory
  at a time, or a single larger document.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty DataFrame with the usual schema.
- Operators that compare documents scan their input more than once, so it should be materialized.
  They write intermediate results under `spark.checkpoint.dir`, so that these survive executor loss.

Nothing else in the library imports this package.
"""
