"""Client-retention analytics on Apache Spark.

``sources`` reads and writes files, ``functions`` provides column expressions, ``operators`` provides
DataFrame transformations, ``models`` trains and applies the churn models, ``streaming`` updates
tables incrementally, and ``plans`` combines these into jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
