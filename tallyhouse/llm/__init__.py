"""Prepare text corpora for language-model training: extract, filter, deduplicate and tokenize.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as an empty string, and long text is never truncated.
- A null ``doc_id`` is passed through like any other value.
- Duplicate rows each produce their own identical result.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read, so their names and nulls have no effect. Operators that return
  documents pass them through, except ``n_chars``, which is updated when the text changes.
"""
