"""Drug-plan coverage and access-to-care analytics on Apache Spark.

``coverage`` and ``access`` implement the analyses as DataFrame transformations, ``plans``
contains the restartable batch builds that persist and publish them, and ``streaming`` contains
the jobs that update tables incrementally. All are built on ``functions`` (column expressions),
``operators`` (generic DataFrame operations) and ``sources`` (readers and writers).
"""

__version__ = "0.1.0"
