"""quarry: ranked keyword retrieval over Q&A site dumps, built on Spark DataFrames.

The library turns line-oriented XML dumps (or any table with an id and a text
column) into a TF-IDF inverted index stored as Parquet, and answers free-text
queries with top-k TF-IDF or cosine ranking, either from the saved index or
straight from the corpus.  Every step is a DataFrame transformation made of
Spark's built-in functions.

Subpackages:

* ``quarry.functions``  column expressions: XML line handling and the analyzer
* ``quarry.sources``    dump ingest, typed loaders and dump validation
* ``quarry.operators``  weighting, scoring, ranking and corpus statistics
* ``quarry.plans``      end-to-end jobs: build, refresh, search, result sinks
* ``quarry.streaming``  incremental ingest and query answering
* ``quarry.jobs``       the jobs over a folder of named Parquet tables
"""

__version__ = "0.1.0"
