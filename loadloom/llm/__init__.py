"""Text corpus preparation for language model training: extraction, filtering, deduplication, tokenisation, packing.

All operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Input text is never truncated.
- Every input row is processed, including duplicates. Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite existing columns of the same name and pass the rest through.
  Operators that return a new table read only the columns that they specify.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
