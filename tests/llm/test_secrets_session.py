"""Secrets are found in a session that has observed rows before.  The credentials are made up."""

from hashlib import sha1

from pyspark.sql import Observation
from pyspark.sql import functions as F

from marquee.llm.secrets import find_secrets


def test_after_an_observation(spark, documents):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    texts = [f'token = "{sha1(bytes([i])).hexdigest()}"' if i % 2 else f"see the page a-long-name-of-item-{i:020d} there" for i in range(40)]
    found = find_secrets(documents(texts)).where("is_secret").collect()
    assert {r.doc_id for r in found} == set(range(1, 40, 2))
