"""tidewater: raw-data ingestion and analysis jobs built on Spark DataFrames.

Subpackages:

* ``sources``   readers for landed files and tables, and the sinks that publish them
* ``functions`` column expressions (surrogate keys, audit stamps, word and field splitting, log patterns)
* ``operators`` DataFrame -> DataFrame building blocks (contracts, customers, access logs, ratings,
                metrics, recommendations, retention, sensor lines, words)
* ``plans``     the runnable jobs: each takes a SparkSession and the folder holding the landed tables
* ``streaming`` Structured Streaming jobs with checkpointed, replay-safe sinks
"""

__version__ = "0.1.0"
