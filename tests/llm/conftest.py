import pytest
from pyspark.sql import functions as F


@pytest.fixture
def make_docs(spark):
    """Documents from texts (ids from 0), or from (id, text) pairs, with the columns of the table."""
    def make(texts, lang="en"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, "doc_id long, text string")
        return df.select("doc_id", "text", F.lit(lang).alias("lang"), F.lit("web").alias("source"),
                         F.length("text").cast("long").alias("n_chars"))
    return make
