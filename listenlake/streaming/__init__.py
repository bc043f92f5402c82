"""Structured Streaming forms of the landing, loads and daily metrics.

Landed files arrive in a folder; a file-source stream turns each new file
(one per run date) into a micro-batch.  Stateful results are kept as
versioned tables in a lake and merged once per micro-batch inside
``foreachBatch``; each merge commits with its batch id, so a batch replayed
after a restart is recognised and not applied twice.  Nothing is dropped
for lateness: every state is keyed, never windowed by a watermark.
"""
