"""Streaming jobs that incrementally update a stored result from a file source.

Each call processes the files that have arrived since the last call with the same ``store_dir``, at
most ``files_per_batch`` per micro-batch, and returns the updated result. The jobs use no
watermarks, because accounting results must include all late-arriving rows.
"""
