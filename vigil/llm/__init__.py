"""Preparing text for language-model training: counting, filtering, de-duplicating, mixing, packing.

Functions that run on the workers travel there with the job, so the package
need not be installed on them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
