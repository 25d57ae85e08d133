"""shelfwise: ratings and reviews turned into personalised book rankings, on Spark.

The package is organised by kind of work:

* ``sources``   - reading the landed tables and text lines, writing rating lines and lists
* ``functions`` - column expressions shared by the operators (parsing, tokens, vectors)
* ``operators`` - DataFrame-in, DataFrame-out building blocks (validation, indexes,
  keywords, Naive Bayes, factor models, retrieval)
* ``plans``     - end-to-end jobs over a folder of tables, one function per job
* ``streaming`` - Structured Streaming versions of the ingestion and rating jobs
"""

__version__ = "0.1.0"
