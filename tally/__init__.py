"""Counting, ranking and naming records in large delimited text files, on Spark.

* :mod:`tally.functions` - column expressions that split lines and read counts.
* :mod:`tally.sources` - lines from text files or line tables; typed count and name files.
* :mod:`tally.operators` - record filters, counts, sorts, positions, top-k and lookups.
* :mod:`tally.sinks` - text output, quarantine folders and a keyed totals table.
* :mod:`tally.plans` - the seller, category and saved-count jobs built from them.
* :mod:`tally.streaming` - the same counts kept current as files land.
"""
