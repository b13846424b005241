"""winnow: how far can a wide labelled table be narrowed before a classifier gets worse?

Spark-native feature ranking, projection and scoring. Rows stay distributed; only
model-sized state (coefficients, a covariance matrix, a bounded set of landmarks)
reaches the driver.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (Arrow batch reducers) travel with each job by value,
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
