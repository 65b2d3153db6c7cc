"""Structured Streaming jobs: continuous scoring, running profiles and continuous loads.

Each job reads files as they land in a folder, keeps its progress in a
checkpoint folder and writes in a way a replayed micro-batch cannot double:
either Spark's file sink, whose commit log makes appends exactly-once, or a
``foreachBatch`` write keyed by the batch id, which a replay overwrites.
Running the same job again with the same checkpoint resumes where it stopped.
"""
