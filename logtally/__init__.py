"""logtally: access-log analytics on Spark.

Reads raw web-server access logs (common or combined format), removes bot and
static-asset traffic, splits API from user-interface requests and counts usage
per calendar month and per requested ontology.  Every step is a lazy
DataFrame transformation built from Spark's own functions, so one code path
serves a single file on a laptop and a multi-terabyte log archive on a cluster.

Sub-packages:

* ``functions`` - grammar constants and Column expressions (parsing, predicates).
* ``sources``   - table loaders, text-log readers, CSV/JSON sinks, work folders.
* ``operators`` - DataFrame -> DataFrame building blocks (parse, filters,
  aggregates, ranking, sketches, graph components, models).
* ``plans``     - end-to-end reports, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the running reports.
"""

__version__ = "0.1.0"
