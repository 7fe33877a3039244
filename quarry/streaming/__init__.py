"""Restartable Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarted with the same checkpoint and sink continues where it stopped:
no input row is lost and none is counted or written twice.

* Appending jobs use Spark's file sink, whose own commit log makes each
  micro-batch's files visible exactly once.
* Aggregating jobs run in update mode and append each micro-batch's changed
  rows into a folder named after the batch id.  A replayed batch rewrites
  the same folder with the same rows, so replays are harmless; the current
  result is, per key, the row of the highest batch id (``latest_view``).
"""
