"""Operators that prepare a text corpus for training language models. No other part of the library imports them."""
