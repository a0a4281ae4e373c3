"""queuecast: restaurant listing, queue and recommendation analytics on Spark.

The package turns stored search replies, place pages, visitor charts, weekly
crawl snapshots, queue observations and scheduler logs into the tables a
place-recommendation service needs: cleaned listings, static place features
with a cluster label, hour-aware queue estimates and scores, a search table,
incremental change history and job-health reports.

Layout:

* ``functions``  - column-level building blocks (``Column -> Column``).
* ``operators``  - DataFrame-level operators (``DataFrame -> DataFrame``).
* ``sources``    - table readers, CSV snapshots and table publishing.
* ``plans``      - named jobs over a table folder, ``(spark, root) -> DataFrame``.
* ``streaming``  - Structured Streaming forms of the incremental jobs.
"""

__version__ = "0.1.0"
