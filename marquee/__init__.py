"""marquee: a PySpark engine that turns a normalized film catalogue into nested,
searchable documents, keeps them in sync, and searches them.

Everything is expressed as DataFrame operations so that Catalyst plans the work
and it scales with the cluster:

* ``sources``   -- reading the catalogue tables, change exports, bulk files and
  the snapshot store that holds the document collection and its sync state.
* ``functions`` -- column-level building blocks: defaults, cursor parsing, the
  tokenizer pattern, stop-word lists and the two stemmers.
* ``operators`` -- DataFrame -> DataFrame operators: denormalization, upserts,
  text analysis, postings, ranking, facets, validation and quality reports.
* ``plans``     -- whole jobs that read tables from a folder, run operators and
  commit results (sync passes, bulk loads, searches over request tables).
* ``streaming`` -- Structured Streaming versions of the sync, bulk-ingest and
  search jobs.
"""

__version__ = "0.1.0"
