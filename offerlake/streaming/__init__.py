"""Incremental jobs. Each call processes the files added since the last call with the same ``out_dir``.

Watermarks are not used: offer ids must stay unique indefinitely and late records still count, so state
must never expire and late data must never be dropped.
"""
