"""Turn a text corpus into training data: filter, deduplicate, decontaminate, tokenize and pack it.

Document operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases consistently:

- Other columns are ignored regardless of their names, and are not returned.
- Null text is treated as an empty string. Text is never truncated. Empty input gives empty output.
- Every row is a document, even if it is a duplicate or its ID is null or not unique. Null IDs sort
  last. Results with per-row decisions include ``text_hash`` to distinguish rows that share an ID;
  ``documents.filter_by_decisions`` applies those decisions.

Nothing else in tripflow imports this subpackage.
"""
