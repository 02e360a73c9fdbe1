"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise,
null text is treated as empty, text is never truncated, rows with null or duplicate IDs are processed normally, empty
input produces empty output, and output columns overwrite input columns of the same name.
"""
