"""Helpers that shape plans: computed-once derived columns and the parallelism floor."""

from __future__ import annotations

from pyspark.sql import functions as F

from quoteforge.functions import json as J
from quoteforge.functions.columns import settle
from support import spark_rows

# Made-up payloads, including malformed text and a non-numeric price.
PAYLOADS = [
    (1, '{"usd": 5.5}'),
    (2, '{"usd": -1}'),
    (3, '{"usd": "7"}'),
    (4, "not json"),
    (5, None),
    (6, '{"usd": 5.5}'),
]


def _parsed(spark):
    df = spark.createDataFrame(PAYLOADS, "id long, payload string")
    usd = J.member(J.as_object(J.parse("payload")), "usd")
    return df.select("id", F.try_variant_get(usd, "$", "double").alias("usd"))


def test_settle_keeps_rows_and_filters_on_values(spark):
    plain = _parsed(spark)
    settled = settle(plain, ["usd"])
    assert settled.columns == plain.columns
    assert spark_rows(settled) == spark_rows(plain)
    kept = settled.filter(F.col("usd") > 0)
    assert spark_rows(kept) == spark_rows(plain.filter(F.col("usd") > 0))
    # The filter tests the computed value: the payload is parsed once, not again for the filter.
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") <= 1
