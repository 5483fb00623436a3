"""Operators that prepare text for training language models: filtering, de-duplication, masking of
personal data, mixing, tokenising and scoring.

The Python functions of this package travel to the executors by value, so the executors need numpy
and the other libraries named in the README, but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
