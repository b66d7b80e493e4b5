"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with `doc_id` (integer) and `text` columns, and share these conventions:

- Null text is treated as empty, and text is never truncated. Empty input produces an empty result.
- Other columns are ignored, regardless of name. Operators that return their input rows pass them through,
  except that an added column overwrites an existing column of the same name.
- Every input row produces a result, including duplicates. Each operator documents how it handles null or duplicate IDs.
- All pseudo-random choices are derived from a hash of the data, so task retries are deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
