"""End-to-end jobs over a folder of landed tables.

Each public function of the form ``name(spark, tables_dir) -> DataFrame`` runs one job
over the whole tables in ``tables_dir`` and returns its result. Beside a job, an
upper-case ``*_SQL`` constant states the same result in plain SQL over the tables;
the tests compare the two.
"""
