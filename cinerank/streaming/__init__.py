"""Structured Streaming versions of the loading, statistics and serving jobs.

Every job reads its log as a file stream, keeps its progress (and any
running state) in a checkpoint folder, and writes through a sink that makes
a restart safe: the file sink's commit log for appended rows, or rows marked
with their micro-batch for running results, of which the newest counts.  Stopping a
job at any point and starting it again with the same folders neither loses
nor repeats a row.  ``run_*`` functions take an explicit source and output
root so a caller can restart them; the ``(spark, data_dir)`` functions run
one job to the end of the available input and return its result.
"""
