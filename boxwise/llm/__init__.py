"""Operators for preparing language-model training data, each on its own terms.

Nothing else in the library imports this subpackage.
"""
