"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenisation.

Nothing else in the library depends on this package. Its operators take and return DataFrames.
Documents have ``doc_id`` and ``text`` columns, and vectors have ``vec_id`` and ``embedding``. Other
columns may have any name, but are overwritten if an operator adds a column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and regex installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
