"""Operators that prepare LLM training data from raw text. The rest of the library does not depend on them."""
