"""The ledger results computed continuously from message topics (Structured Streaming).

Inputs are ``ledger.blocks`` and ``ledger.txs`` messages (Kafka or landed message files),
decoded into typed rows, de-duplicated by hash within a six-hour event-time lateness, and
fed to built-in aggregations or to ``applyInPandasWithState`` where the result needs
ordered per-key state (running counts, moving averages). Results that change go to a
changelog table written idempotently per micro-batch (latest row per key, provisional rows
included, so a finite run ends complete) and, where the job publishes, to a result topic,
which for the ordered results receives each row once, when the watermark makes it final.
Every query has its own checkpoint and resumes from it.
"""
