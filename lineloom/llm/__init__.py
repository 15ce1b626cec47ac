"""Prepare text corpora for language model training: filtering, deduplication, privacy, tokenization and packing.

Operators take a DataFrame with a ``text`` column; those that compare documents also read ``doc_id``. Unless
documented otherwise, an operator returns one row per input row and preserves all input columns, overwriting any
that share a name with an output column. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
