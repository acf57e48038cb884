"""feedhouse: flat-file feed ingestion and period restatement on Apache Spark.

The library loads fixed-width and delimited feeds into analytic tables, restates
a transaction table month by month, tracks which landed files were loaded, and
reports on landing folders, load audits and the stored tables.  Every job is a
plain DataFrame plan, so Catalyst prunes, pushes down and plans the shuffles.

Subpackages:

* ``functions`` - column expressions (month keys, lenient casts, CSV cells, UTC days).
* ``sources``   - readers for text, layout and delimited files, file manifests and
  the landing-zone tables.
* ``operators`` - DataFrame-to-DataFrame building blocks (layouts, fixed-width and
  delimited parsing, periods, landing rules, audits, sketches, snapshots).
* ``sinks``     - table writes: replace, staging, month restatement, audit append.
* ``plans``     - end-to-end jobs and reports over a folder of landing-zone tables.
* ``streaming`` - exactly-once ingestion of landed files and arrival monitoring.
"""

import logging

__version__ = "0.1.0"

# Library convention: log through the "feedhouse" logger and leave handlers to
# the application.
logging.getLogger(__name__).addHandler(logging.NullHandler())
