"""Text corpus preprocessing for language-model training. Not imported by the rest of the library.

Each operator takes a DataFrame and reads only its documented columns, so other columns can have
any name. Unless documented otherwise, each row is a separate document, even if its id is null or
duplicated; null text is treated as an empty string; and empty input produces empty output.
"""
