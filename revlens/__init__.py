"""revlens: review analytics and recommendation on Spark.

The package turns a raw table of product reviews into cleaned rows, user and
item features, text measures, factor-model recommendations, evaluation
metrics, user segments and descriptive reports.  Every operator is a function
from DataFrames to a DataFrame, so the work stays on the executors and
Catalyst sees one plan per job.

Layout:

* ``sources``   -- declared schemas, readers, writers, model bundles.
* ``functions`` -- column expressions (sentiment, tokens, text measures).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- end-to-end jobs and the named queries over a data folder.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
