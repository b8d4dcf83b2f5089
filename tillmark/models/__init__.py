"""Forecasting, customer clustering and anomaly detection, fitted and scored on the executors."""

import sys

from pyspark import cloudpickle

# Pickle the numeric helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
