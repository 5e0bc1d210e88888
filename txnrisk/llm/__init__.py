"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and mixing.

This subpackage uses the library's general helpers, but the rest of the library does not import it.

Operators take a DataFrame with an integer `doc_id` and a `text` column. They select their inputs first, so extra
columns never collide with internal ones. Per-document operators return one row per input row, regardless of id.
Cross-document operators identify a text by `doc_id`; their docstrings describe how duplicate and null ids are handled.
"""
