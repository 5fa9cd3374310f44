"""The named jobs. Each is a function ``(spark, root, **parameters) -> DataFrame``.

``root`` is the folder that holds the warehouse tables. Parameters default to
the periods and thresholds the reports are normally run with. Where a job's
result can be stated in plain SQL, its module keeps that SQL next to it as a
``*_SQL`` constant; the tests run it on DuckDB over the same tables.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their tasks, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
