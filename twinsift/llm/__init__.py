"""Operators that prepare a text corpus for training language models.

Nothing else in twinsift depends on this package. Its operators follow these conventions:

* Null text is treated as empty, and an empty input produces an empty result with the usual schema.
* An output column replaces an input column of the same name. All other input columns pass through unchanged.
* Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
