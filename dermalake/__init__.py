"""dermalake: Spark jobs that prepare a labelled skin-image dataset and evaluate classifiers on it.

The package is organised by role:

* ``sources``   - readers and writers (Parquet tables, CSV, object folders, run folders).
* ``functions`` - column expressions (path parsing, array arithmetic, exact ranking helpers).
* ``operators`` - DataFrame -> DataFrame steps (cleaning, file labelling, evaluation, images, training).
* ``plans``     - whole jobs and the named queries built from the operators.
* ``streaming`` - Structured Streaming versions of the jobs that keep tables current.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside tasks (Arrow batch steps, object writers) are shipped by value, so
# executors need pyspark, numpy and pandas but not this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
