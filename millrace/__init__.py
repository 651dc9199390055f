"""millrace: warehouse and content jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   - typed table scans and table writers (overwrite, append,
  staged publish, dynamic partition overwrite, bulk export).
* ``functions`` - column expressions: calendar arithmetic, money rounding,
  text helpers.
* ``operators`` - DataFrame -> DataFrame building blocks: temporal joins,
  distributed prefix scans, the lot ledger, the retail size report and
  article extraction and enrichment.
* ``plans``     - end-to-end jobs that read a folder of tables and return
  the result DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
