"""Operators that turn a web crawl into training data for language models.

The rest of the library does not depend on this package. Its operators follow three conventions:

- Every input row is treated as a separate record, even if its id is null or duplicated.
- An added column overwrites any input column with the same name (case-insensitive).
- Empty input produces an empty result with the usual schema.
"""
