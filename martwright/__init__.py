"""Martwright: staging loads and a star-schema sales warehouse on PySpark.

Data flows through the packages in this order:

* ``sources`` reads operational databases, CSV feeds and landed extracts;
* ``plans`` contains the jobs that load staging and build the warehouse;
* ``quality``, ``reports`` and ``learning`` provide data quality checks, reports and ML models;
* ``streaming`` keeps tables up to date between full loads.

These packages build on the domain-independent ``operators`` and ``functions``, use the table
definitions in ``model``, and persist their output through ``storage``.
"""

__version__ = "0.2.0"
