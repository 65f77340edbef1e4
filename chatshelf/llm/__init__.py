"""Training corpus preparation: deduplication, decontamination, scans, classifiers and tokenization.

Every operator takes a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns and, unless
documented otherwise, follows these rules:

- Null text is treated as an empty string. Text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null ID. Empty input yields empty output.
- Other columns pass through. An input column with the same name as an output column is overwritten.
"""
