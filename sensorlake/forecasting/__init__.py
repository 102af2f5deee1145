"""Feature engineering, training and scoring for the AQI forecasting models."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy code by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
