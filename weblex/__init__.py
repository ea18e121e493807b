"""weblex: web-audience and labeled-text analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   – readers for the input tables, raw log folders and CSV exports.
* ``functions`` – column expressions: log-line validation and parsing, text cleaning
  and tokenizing.
* ``operators`` – DataFrame -> DataFrame building blocks: visits and quarantine, audience
  counts, log timing and copies, sketches, word samples, the exact seeded split, the four
  word classifiers and their scoring, and union/cache/preview helpers.
* ``plans``     – whole jobs that read tables, run operators and store their results.
* ``streaming`` – Structured Streaming versions of the audience counts, line sources, and
  sinks that stay exactly-once without overwriting stored files.
"""

__version__ = "0.1.0"
