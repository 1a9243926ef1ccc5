"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise:

- Operators return one row per input row, with `doc_id` and their output columns. Other input columns are
  ignored, regardless of name. Functions that filter or rewrite documents return the input columns.
- Null text is treated as an empty string, and text is never truncated.
- IDs are passed through. They may be null or duplicated, and identical rows produce identical results.
- Empty input produces an empty result with the usual schema.

Predefined jobs that run on a data directory are in `cohortwatch.llm.jobs`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
