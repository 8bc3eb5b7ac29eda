"""Inputs for the tests of the corpus operators."""

import duckdb

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, parts=3):
    """A documents table from (doc_id, text) pairs that a test makes up."""
    full = [(i, t, None, None, None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(full, DOCUMENTS).repartition(parts)


def corpus_duck(folder):
    con = duckdb.connect()
    for table in ("documents", "labels", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con
