"""Operators that prepare a text corpus for training language models."""

from .._shipping import ship_package_by_value

ship_package_by_value()
