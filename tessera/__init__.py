"""tessera: composable PySpark jobs for ratings analytics, term and proximity
search, n-gram ranking, graph metrics, report tables and a random forest.

Every job is a function of DataFrames (in ``tessera.operators``) with a thin
``(spark, data_dir)`` wrapper in ``tessera.plans`` that reads the named
Parquet tables of a data folder.  Spark does all planning and execution.
"""

__version__ = "0.1.0"
