"""DataFrame -> DataFrame operators; each composes with DataFrame.transform."""

import sys

from pyspark import cloudpickle

# Some operators run functions inside Spark tasks; ship them by value so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
