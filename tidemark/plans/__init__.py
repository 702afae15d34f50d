"""Ready-made reports over the order, access-log, score-feed, reading and text tables.

Each report comes in two layers: a function of DataFrames that does the work (usable on
any source, batch or stream), and a function of ``(spark, base_dir)`` that reads the
tables named ``<base_dir>/<table>.parquet`` and calls it. Where a report has a plain
SQL statement of its result, that statement sits next to it as a constant and the tests
compare the two.
"""
