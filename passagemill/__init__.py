"""Chunking, embedding, vector search and retrieval chat as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
