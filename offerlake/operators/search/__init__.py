"""Score many probes against many rows without materializing their cross join in Spark.

Spark co-locates bounded blocks from both sides. Each task multiplies them as matrices and returns
only the required results, such as the top-k matches per probe.
"""
