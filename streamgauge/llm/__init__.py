"""LLM training data preparation: filtering, deduplication, mixing and tokenization.

Operators take a table of documents with an integer ``doc_id`` and a ``text`` column. They fall into
two categories, which handle edge cases as follows:

* Row-level operators (toxicity, URLs, pieces) add columns to their input, overwriting any with the
  same name. They preserve every row, including duplicates and rows with a null id.
* All other operators return a new table keyed by id. They ignore any other input columns regardless
  of name, drop rows with a null id, and treat rows with the same id as one document.

All operators treat null text as empty, read texts without truncation, and return an empty result
for empty input. Intermediate tables are written to ``spark.checkpoint.dir``, so they survive
executor loss.
"""
