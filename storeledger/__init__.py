"""storeledger: a Spark-native retail sales warehouse.

Loads landing datasets into typed warehouse tables, merges sale fragments,
prices baskets, splits a topic of nested JSON sale events into header and
line-item tables with a replay-safe archive, checks keys and column rules,
and computes daily, department, product, inventory and customer reports.

Every operator is a function from DataFrames to DataFrames built on the
DataFrame API; jobs in :mod:`storeledger.plans` read tables from a root
folder and compose the operators.
"""

__version__ = "0.1.0"
