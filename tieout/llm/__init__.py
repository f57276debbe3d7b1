"""Corpus preparation for language model training: filtering, deduplication, counting and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Each
documents how it handles nulls, ties and duplicate rows. All operators follow these rules:

- Empty input produces an empty result with the usual schema.
- Texts are processed in full, regardless of length.
- Extra columns never affect the result. An operator that adds columns overwrites those with the same
  name and passes all others through.

Nothing else in the library depends on this package.
"""
