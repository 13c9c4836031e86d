"""Operators that prepare text for training language models. No other package depends on them."""

from leadsieve.session import ship_module_to_executors

ship_module_to_executors(__name__)
