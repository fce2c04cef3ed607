"""docweave: document collections to search-ready chunk tables, on Spark.

Subpackages:

* ``functions`` - column expressions and Arrow UDFs (text cleaning, mention
  extraction, tokenizers).
* ``operators`` - DataFrame-to-DataFrame steps (documents, lookup, numbering,
  chunking, embedding, search, vector index, reports).
* ``sources`` / ``sinks`` - input folders and checkpoints; checkpoint writers,
  the versioned index table and delivery to external services.
* ``plans`` - end-to-end ingest and reload.
* ``streaming`` - Structured Streaming versions of loading, ingest and serving.

``docweave.jobs`` holds ready-made jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
