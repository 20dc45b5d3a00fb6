"""Operators for preparing language-model training data: each module holds one operator."""

import sys

from pyspark import cloudpickle

# Functions run by workers travel with their code, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
