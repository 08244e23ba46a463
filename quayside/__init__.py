"""quayside: Spark jobs that load bank feeds into a warehouse and align market event histories.

The package is organised by role:

* ``sources``   - readers: typed event feeds, fixed-width lines, XML documents, JDBC and catalog tables.
* ``sinks``     - writers: JSON folders, partition overwrites, delimited text tables, CTAS.
* ``operators`` - reusable DataFrame operators: forward fill, as-of join, pivot fill, alignment,
  flattening, change capture, connected components, tree rollup.
* ``functions`` - column-level helpers (record layouts, validation rules, time slicing, text keys).
* ``plans``     - complete jobs of the form ``job(spark, tables_dir) -> DataFrame`` over the feed tables.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
