"""linkrank: influence ranking over large directed graphs on Apache Spark.

The package loads referral-style edge lists, computes degrees and a damped
link-analysis rank with convergence tracking, extracts the subgraph among the
most-linked nodes, and joins results to a provider registry and a specialty
taxonomy to produce top-N reports.  Every operator takes and returns Spark
DataFrames; the only values that travel to the Python driver are scalars
(the node count and one convergence statistic per step).

Layout:

* ``linkrank.sources``   readers and writers for the delimited text formats
* ``linkrank.functions`` column expressions (parsing, formatting, ordering keys)
* ``linkrank.operators`` graph, ranking, registry and sketch operators
* ``linkrank.plans``     end-to-end jobs built from the operators
* ``linkrank.streaming`` Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
