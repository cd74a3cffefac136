"""Text corpus preparation for language model training: filtering, deduplication, scanning and tokenization.

Every operator takes a DataFrame of documents with an integer `doc_id` column and a `text` column. Unless documented
otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Text is never truncated.
- Each input row produces one output row, even with null or duplicate IDs. Empty input produces empty output.
- Extra columns never affect results, regardless of name. Operators that filter or rewrite pass them through.
"""
