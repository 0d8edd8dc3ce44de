"""Dimensional and fact modelling on PySpark.

``functions`` contains column expressions, and ``operators`` contains the DataFrame transformations
built from them. Readers and persisted tables are in ``sources``; jobs are in ``plans`` and
``streaming``.
"""

__version__ = "0.1.0"
