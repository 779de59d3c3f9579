"""Web text preprocessing for language model training, from archives and HTML to clean, tokenized shards.

Nothing else in the library depends on this package. Its operators handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes become U+FFFD. Texts are never truncated.
- IDs may be null or duplicated. Every input row is processed; each operator documents how it handles duplicates and ties.
- Empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, regardless of name. Only a column with the same name as a
  result column is replaced, as with ``withColumn``.
"""
