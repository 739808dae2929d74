"""marquee: Spark jobs for a nightclub booking service.

The service sells event tickets, holds tables, takes payment receipts over
chat and approves them by admin reaction.  This package rebuilds its data
work as DataFrame jobs that run over whole tables: reports on stock, orders
and revenue; bulk state changes (sales, holds, approvals, check-ins,
cancellations, sweeps) applied to tables of requests; integrity checks and an
audit trail; chat message classification and session state; and windowed
service metrics over the webhook traffic.

Sub-packages:

* ``sources``   -- fixed-schema readers for the database export, the webhook
  log and the typed tool requests, plus writers.
* ``functions`` -- column-level helpers (pattern matching, deadlines, money,
  JSON rendering, keyword rules).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- whole jobs of ``(spark, folder)`` that read the tables,
  run the operators and, where the job persists results, write them.
* ``streaming`` -- Structured Streaming forms of the stream jobs.
"""

__all__ = ["session"]
