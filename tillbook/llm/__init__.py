"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id are dropped. Rows are deduplicated by id, keeping the maximum content value.
- Only the named input columns are read, so other columns cannot collide with output columns.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed. For this to work, code
# that runs in a task must import names from sibling modules rather than the modules themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
