"""feedroute: route mixed record feeds by content with Spark.

Records are lines of six space-separated text fields (``Type C2 C3 C4 C5 C6``).
The library parses them, routes them by tag, writes them in several formats
with replay-safe delivery, names outputs after their inputs, and audits the
state a streaming run left behind (its logs, listings and output lines).

Subpackages:

* ``functions``  Column expressions: record parsing and writing, path rules.
* ``sources``    Readers for table folders, landed feed files and streaming logs.
* ``operators``  DataFrame -> DataFrame building blocks (routing, lineage, audits).
* ``sinks``      Writers: delimited text, other formats, named per-input files.
* ``streaming``  Structured Streaming jobs that route, count and name outputs.
* ``plans``      End-to-end jobs over a folder of tables, one function per report.
"""

FIELDS = ("Type", "C2", "C3", "C4", "C5", "C6")
ROUTES = ("usage", "topup")
