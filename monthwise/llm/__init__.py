"""Operators that turn a raw text corpus into LLM training data. The rest of the library does not depend on them."""
