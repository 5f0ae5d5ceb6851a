"""Account review tables for unclaimed-property work, built as Spark DataFrame jobs.

The package turns effective-dated account, owner, address, position and activity
sources into review tables: who owns each account, which state it falls under,
what it is worth, whether its mail comes back and when its owners were last in
contact.  Every job is a lazy DataFrame plan; only sinks run actions.

Layers:

* ``reclaim.functions``  column expressions (codes, dates, money, addresses)
* ``reclaim.operators``  general DataFrame operators (first/top per key, interval
  joins, indicators, routing, unions, pivots, rule tables)
* ``reclaim.sources``    reading, trimming, CSV loading, schema conformance, sinks
* ``reclaim.plans``      the domain jobs that compose operators into tables
* ``reclaim.streaming``  incremental maintenance of the last-contact tables
"""

__all__ = ["DEFAULT_AS_OF"]

DEFAULT_AS_OF = "2024-02-01"
