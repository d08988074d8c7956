"""Text corpus preprocessing for language model training.

Operators read ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented. Reports return ``doc_id``
with their own output columns and ignore all other input columns; filters return the input columns unchanged.
Extra columns therefore cannot collide with internal names. Only ``fingerprint_documents`` adds columns, overwriting
any with the same name. Unless documented otherwise, null text is treated as empty, and null ids, languages and
sources are treated as regular values. Texts are never truncated, and empty input produces empty output.
"""
