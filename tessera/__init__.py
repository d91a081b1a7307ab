"""tessera: ledger backfill, shop-catalog extraction and message archiving on Spark.

Three independent workloads share one package:

* ledger   -- fill the missing balance unit of accounting postings from unit
              properties, with an audit trail and per-company counts;
* catalog  -- turn captured shop pages (two page layouts) into clean, sorted
              product tables with dynamic attribute columns and exports;
* messages -- archive a topic log as raw bytes and JSON envelopes with
              checkpointed, exactly-once output, and publish payload files.

Every operator is a ``DataFrame -> DataFrame`` function (``tessera.operators``),
column-level helpers live in ``tessera.functions``, table readers and writers
in ``tessera.sources``, runnable jobs in ``tessera.plans`` and the streaming
archive in ``tessera.streaming``.
"""

__all__ = ["session"]
