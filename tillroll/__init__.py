"""tillroll: retail invoice analytics on Spark.

Invoice lines are typed and nested into invoice events, landed as bronze
files partitioned by year, modelled as a five-table star schema (silver) and
summarised into sales, customer, product, geography, returns, basket and
seasonality reports (gold). Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans the work and
it scales with the cluster.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python functions shipped to tasks are pickled by value, so executors need no
# installed copy of the package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
