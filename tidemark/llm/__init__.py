"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenisation and sharding.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is always processed in full, regardless of length;
- empty input produces an empty result with the usual schema;
- other columns pass through unchanged, including nulls, and an added column replaces any column of the same name.
"""
