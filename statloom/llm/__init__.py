"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Shared conventions:

- A word is a sequence of characters other than ASCII whitespace. Null text is treated as an empty string.
- Texts are always processed in full; each task handles them in batches of a few megabytes.
- Operators that add columns overwrite input columns with the same names and leave all others unchanged.
- Empty input produces an empty result with the usual schema.
"""
