"""shoplens: e-commerce analytics on Spark DataFrames.

The library turns six shop tables -- accounts, catalogue, orders, order
lines, a clickstream log and a catalogue change log -- into catalogue and
sales summaries, event-log audits, session profiles, point-in-time lookups,
conversion funnels, rolling active-user counts, cohort retention and
streaming reports.

Layout:

* ``sources``   -- declared table schemas, readers and the batch loader.
* ``functions`` -- column expressions (name cleaning, exact rounding, weeks).
* ``operators`` -- reusable skew-safe building blocks (ordered scans,
  as-of lookups, timed funnels, trailing windows, connected components).
* ``plans``     -- the analyses, each a function from DataFrames to one
  lazy DataFrame.
* ``streaming`` -- Structured Streaming ingestion and incremental reports.
* ``jobs``      -- one ``(spark, table_dir)`` entry point per analysis.
"""

__version__ = "0.1.0"
