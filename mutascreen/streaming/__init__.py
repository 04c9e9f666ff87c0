"""Incremental versions of the jobs on Structured Streaming.

Progress lives in checkpoint folders, so a restarted query resumes where it
stopped. Appends go to the file sink, which commits each micro-batch exactly
once. Merges run in ``foreachBatch``: each batch adds one part to a table, in
proportion to its own size, and the parts are merged when they are read. A
replayed batch finds its part complete, so no row counts twice.
"""
