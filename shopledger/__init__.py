"""Retail order analytics on Spark.

The package turns a web shop's order data (catalog, customers, orders, order
lines and the raw requests the shop receives) into sales reports, order
histories, bulk order placement against finite stock, customer and category
maintenance, price backfills and integrity audits.  Every operator is a plain
function from Spark DataFrames to a DataFrame, built from Spark's own
relational operators so that Catalyst plans it and the work spreads over the
cluster.

Layout:

* ``sources``    declared table schemas, readers, request-body parsing
* ``functions``  column helpers: money, e-mail rules, key numbering, joins
* ``operators``  the query operators (reports, history, placement, audits, ...)
* ``plans``      jobs that read, compute and write tables atomically
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
