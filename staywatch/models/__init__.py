"""Churn models implemented as Spark jobs: a recurrent network, and a perceptron stacked with k-nearest neighbours.

Spark handles partitioning and shuffling; each task runs its computation in NumPy over Arrow batches.
"""

from pyspark import cloudpickle

import staywatch

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(staywatch)
