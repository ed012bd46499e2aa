"""folio: Spark jobs for the request log of an online reading service.

The package loads daily slices of the request log, the book catalogue and the
registered users into a day-partitioned Parquet warehouse, rebuilds summary
tables of reading by country, language and gender and of search terms, and runs
ranked reports and audience and reading-behaviour analyses on top of them.

Everything is expressed with Spark's DataFrame, SQL, ML and Structured
Streaming APIs; operators take DataFrames and return DataFrames.
"""

__version__ = "0.1.0"
