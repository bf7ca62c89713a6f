"""Jobs that prepare text for training language models: cleaning, filtering,
deduplication, packing and encoding.

One module per operator, each taking and returning DataFrames.  ``texts``
holds the shared Arrow-batch text handling, ``jobs`` the ready-made jobs over
a folder of Parquet tables.
"""
