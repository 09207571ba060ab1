"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark.cloudpickle import cloudpickle

# Functions of this package travel with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
