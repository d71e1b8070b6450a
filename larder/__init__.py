"""larder: batch and streaming jobs for a sales warehouse and a film-rental store, on Spark.

Subpackages:

* ``functions``  -- column expressions shared by the jobs (date and price parsing, paths).
* ``sources``    -- readers and writers: CSV / JSON-lines / Avro files, table replace and
                    partition-overwrite helpers, and a paged HTTP API data source.
* ``operators``  -- reusable DataFrame operators (top-k, connected components, sketches,
                    interval overlaps, latest-version and history merges).
* ``plans``      -- the jobs themselves, one function per job.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
