"""Structured Streaming forms of the traffic and log-monitor jobs.

* ``circ_trends``  hourly distinct borrowers per branch, with a watermark
* ``log_alerts``   alerts for each arriving monitoring message, once per message
* ``sinks``        per-batch folders that make re-executed batches idempotent
"""
