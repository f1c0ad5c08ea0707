"""tablework: Spark DataFrame jobs for cleaning, reconciling and reshaping tabular data.

The package is organised by layer:

* ``functions`` - column expressions (number parsing, text normalisation, date tokens).
* ``sources`` - declared table schemas, readers and writers (Parquet, CSV, ORC catalog
  tables, ``.xlsx`` workbooks).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (reset-aware counters,
  reconciliation, reshaping of wide sheets, interval dating, quality reports, upserts).
* ``plans`` - the end-to-end jobs of each domain, each a function of
  ``(spark, data_dir)`` that reads the input tables and returns a DataFrame.
* ``streaming`` - Structured Streaming variants of the jobs that must follow arriving data.
"""

__version__ = "0.1.0"
