"""End-to-end jobs and reports over a folder of tables.

Each ``run_*`` function takes ``(spark, root)``, where ``root`` holds the
tables as ``<name>.parquet``, and returns a DataFrame.  The ``*_SQL``
constants beside them state the same results in DuckDB for the tests.

* :mod:`quotebars.plans.public`   - the public spread job and its decisions;
* :mod:`quotebars.plans.terminal` - the terminal spread job;
* :mod:`quotebars.plans.store`    - loads, stores, exports and snapshots;
* :mod:`quotebars.plans.feeds`    - normalised reads and feed-level results;
* :mod:`quotebars.plans.quality`  - data-quality reports;
* :mod:`quotebars.plans.reports`  - summaries, comparisons and top lists.
"""
