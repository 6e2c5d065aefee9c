"""LLM training data preparation: filtering, near-duplicate removal, source mixing, tokenization and sharding.

Each operator has its own module and accepts any DataFrame; `jobs` applies them to the tables in a data directory.
The rest of the library does not depend on this package.
"""
