"""circlens: library circulation and collection analytics on Spark.

The package is organised by what each layer hands the next:

* ``sources``   typed readers for the reporting extracts, plus sinks;
* ``functions`` Column expressions (codes, text, time, log parsing);
* ``operators`` DataFrame -> DataFrame building blocks (filters, joins,
  windows, grids, routing);
* ``plans``     the reports, each a pure function of DataFrames plus a
  ``*_query(spark, data_dir)`` loader that reads the tables from a folder;
* ``streaming`` Structured Streaming forms of the traffic and log jobs.
"""

__version__ = "0.1.0"
