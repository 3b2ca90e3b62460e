"""Operators that prepare text corpora for training language models.

Functions that Spark runs inside its tasks travel with the job, so executors
need numpy, pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
