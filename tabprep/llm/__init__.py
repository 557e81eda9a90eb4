"""Operators that turn a table of raw text into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Any column may contain nulls, and the input may be empty. Each operator documents how it handles null text.
- Duplicate rows are not treated specially: each gets its own result.
- A result column replaces an input column of the same name. No other name is reserved.
- Texts are always processed in full. A task holds a few megabytes of text at a time, or a single text if it is larger.
"""
