"""Preparing text for language-model training: scoring, filtering, deduplication, mixing.

Functions that run in Python workers are shipped with each job, so workers need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
