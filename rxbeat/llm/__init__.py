"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``; some operators also read ``lang`` or
``source``. Columns added by an operator overwrite those of the same name, and all others pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
