"""Operators that turn a text corpus into training data for language models.

Each operator takes a DataFrame and the names of its ID and text columns. Unless documented otherwise, it returns all
input rows, including duplicates, and adds its output columns, overwriting input columns of the same name. Null text
is treated as an empty string, and an empty input produces an empty result.
"""

from castmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
