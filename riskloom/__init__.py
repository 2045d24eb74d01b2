"""riskloom: loan-risk analytics as Spark DataFrame jobs.

The package turns a raw feed of loan applications into a current
applications table, model features and censored survival labels; makes
reproducible splits; profiles defaults; scores, explains and trains
gradient-boosted Cox survival models; and compares them with an existing
rule-based decision at equal approval volume, overall and per group.

Subpackages:

* ``sources``   -- reading and writing tables (feed, CSV uploads, model store)
* ``functions`` -- column-level helpers (keyed hash, guarded ratios, labels)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks
* ``plans``     -- whole jobs taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
