"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take DataFrames with an integer `doc_id` column and a `text`
column. For all operators:

- null text is treated as empty, and long text is never truncated;
- empty input produces an empty result;
- extra columns are ignored or passed through unchanged, regardless of their names or null values.

Each operator documents how it handles ties, duplicate rows and null ids. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
