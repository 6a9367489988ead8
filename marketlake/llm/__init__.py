"""Operators that turn raw text into training data for language models.

Unless documented otherwise, document DataFrames have `doc_id` and `text` columns. Null text is treated as an
empty string, other columns may have any name, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
