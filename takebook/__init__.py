"""Spark jobs for a studio that animates portraits from video takes.

The jobs validate and plan requests before credits are spent, track them through the generation
service's logs, and build a catalog and reports from the archived run folders.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
