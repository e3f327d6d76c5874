"""Operators that turn a raw corpus into training data for language models.

Unless its docstring says otherwise, every operator here follows these rules:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Documents are processed whole. A task holds a batch of a few megabytes, or one larger document.
- Each input row produces one output row, even if rows or ids are duplicated or null.
- Empty input produces an empty result with the usual output schema.
- Extra columns may have any name, but are overwritten by output columns with the same name.
"""
