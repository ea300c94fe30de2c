"""tidewater: everyday data-lake work expressed as Spark DataFrame jobs.

The package reads landed files and tables, reshapes and aggregates them, and
writes results back, keeping the heavy lifting inside Spark's optimizer and
executors.  Sub-packages:

* ``sources``   - readers for Parquet, CSV, XML, catalog tables and landed file sets
* ``sinks``     - CSV writers (parallel gzip parts, single named file)
* ``functions`` - Column expressions (trimming, header normalization, padding, JSON payloads)
* ``operators`` - DataFrame transforms (totals, periods, ranks, pivots, sketches, components)
* ``plans``     - ready-made jobs over the score data mart, the access log and the landing zone
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
