"""Jobs over the Parquet tables of a data folder, each ``job(spark,
data_dir) -> DataFrame``: ``ratings``, ``search``, ``links``, ``follows``,
``glucose``, ``revenue``, ``colleges``, ``flow``, ``forest`` and
``specimens``.  Each module's ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables.  ``python -m tessera list`` names them all.
"""
