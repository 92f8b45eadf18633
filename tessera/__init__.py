"""tessera: Spark DataFrame jobs for text, link graphs, vectors, wide-column tables and streams.

Every operator takes and returns DataFrames and is planned by Catalyst; the
``plans`` package binds the operators to tables stored as Parquet.
"""

__version__ = "0.1.0"
