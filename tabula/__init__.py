"""tabula: relational reporting analyses as PySpark DataFrame jobs.

* :mod:`tabula.sources` declares the input tables and opens them.
* :mod:`tabula.functions` holds the column expressions the reports share.
* :mod:`tabula.operators` holds the relational operators Spark lacks as one call:
  tie-keeping extremes, distributed row numbers and hierarchy walks.
* :mod:`tabula.plans` holds the analyses, one module per domain (vehicles, racing,
  hotels, organisation); every analysis is ``fn(spark, source, **params)``.
* :mod:`tabula.streaming` keeps per-car race statistics current as results arrive.
"""

__version__ = "0.1.0"
