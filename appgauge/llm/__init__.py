"""Operators that prepare a text corpus for training language models.

Most take a DataFrame with a `text` column, plus an integer `doc_id` if they compare documents.
Unless documented otherwise, null text is treated as empty, each input row produces one output row,
empty input produces empty output, and output columns overwrite input columns of the same name.
Each text is processed in full, so a task's memory usage grows with its longest text.
`queries` applies the operators to the tables in a data directory. Nothing outside this package depends on it.
"""
