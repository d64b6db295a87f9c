"""Operators that prepare training data for language models. Nothing else in the library depends on them."""

from tallymill.session import register_pickle_by_value

register_pickle_by_value(__name__)
