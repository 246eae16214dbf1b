"""ledgerflow: ledger analytics on Spark.

Loads raw exports of an account-based blockchain (blocks, transactions, event logs and
token transfers), decodes token transfers from logs, and computes token counts, holder
balances, per-block maxima, moving averages of block activity, hourly gas totals and
per-address activity, in batch and on Structured Streaming.

Layout:

* ``functions``  column expressions (amounts, hex words, UTC time labels, addresses)
* ``sources``    readers and writers: fixed-schema CSV, Parquet, keyed JSON messages
* ``operators``  reusable DataFrame operators (endpoint expansion, bucketed windows,
                 running totals, top-n, connected components, upserts)
* ``plans``      the analytics and data-quality jobs, one function per result
* ``streaming``  the same results computed continuously from message topics
* ``catalog``    every result as a function of ``(spark, source_dir)``
* ``session``    recommended settings, input-sized partition settings, the shared work folder
* ``cli``        command-line entry points (``python -m ledgerflow``): ingest, batch, stream, query
"""

__version__ = "0.1.0"
