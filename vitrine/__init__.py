"""vitrine: marketplace analytics as Spark DataFrame jobs.

The package turns the raw tables of a marketplace (sales tables, landed API
responses of a listing search, flat listing exports and yearly country
indicators) into analysis tables.  Every job is a function that takes
DataFrames (or a folder of Parquet tables) and returns a lazy DataFrame, so
Catalyst plans the whole job and the same code runs on one machine or on a
cluster.

Layout:

* ``sources``   -- table loading, declared schemas, text formats and sinks.
* ``functions`` -- column expressions (cleaning, parsing, dates, URLs).
* ``operators`` -- reusable DataFrame operators (latest version per key,
  distributed ordered index, audits, profiles, statistics, upserts).
* ``plans``     -- the end-to-end jobs, one module per subject.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

from vitrine.session import get_session, scratch_dir

__all__ = ["get_session", "scratch_dir"]
