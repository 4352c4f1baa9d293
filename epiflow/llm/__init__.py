"""Operators that prepare text for training language models; nothing else in epiflow imports them."""
