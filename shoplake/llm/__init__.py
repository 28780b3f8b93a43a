"""Operators that prepare training text for language models, each a Spark job over whole tables."""
