"""Prepare training data for language models: filter, deduplicate, profile, mix and format text.

All operators take and return DataFrames and follow these conventions:

- Null text is treated as an empty string. Each document is processed whole, so task memory scales
  with the longest document rather than with the size of the table.
- Columns that an operator does not read never affect it, regardless of their names. When it returns
  the input rows, an output column overwrites any input column with the same name.
- Empty input produces an empty result with the usual schema.
"""
