"""verbarium: review analytics and keyword search over text, written as Spark jobs.

Sub-packages:

* ``functions``: column expressions for lines, word pieces, search tokens and bodies.
* ``sources``: declared-schema readers for tables, loose JSON, folders of files, and text sinks.
* ``operators``: word counts, review statistics, term statistics, TF-IDF, scoring, sketches.
* ``plans``: end-to-end jobs that take a session and a folder of input tables.
* ``streaming``: incremental versions of the counting and indexing jobs.
"""

__version__ = "0.1.0"
