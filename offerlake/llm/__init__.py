"""Prepare text corpora for language model training: scoring, filtering, deduplication, mixing and packing.

The rest of the library doesn't depend on this package. Its operators share these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* Unused columns are ignored or passed through. An input column with the same name as an output column is replaced.
* Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""
