"""Marquee: cleaning, reports, network analysis and streaming for scraped film and TV listings."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
