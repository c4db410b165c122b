"""Validation rules, case by case.  Every payload here is made up for the test,
including the deliberately broken ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quoteforge.operators import ingest, validation
from quoteforge.schemas import LANDED

SPOT_CASES = [
    ('{"bitcoin":{"usd":1e3,"brl":5.25,"eur":-1}}', None, None),
    ("[]", "not_object", None),
    ("{}", "missing_asset", "bitcoin"),
    ('{"bitcoin":null}', "asset_not_object", "bitcoin"),
    ('{"bitcoin":{"usd":1}}', "missing_currency", "brl"),
    ('{"bitcoin":{"usd":null,"brl":5}}', "null_price", "usd"),
    ('{"bitcoin":{"usd":"1","brl":5}}', "non_numeric", "usd"),
    ('{"bitcoin":{"usd":0}}', "non_positive", "usd"),
    ('{"bitcoin":{"usd":true,"brl":5}}', "non_numeric", "usd"),
    ('{"bitcoin":{"usd":NaN,"brl":5}}', "malformed_json", None),
    ('{"bitcoin":{"usd":1e15,"brl":5}}', "out_of_range", "usd"),
    ('{"BITCOIN":{"usd":1,"brl":5}}', "missing_asset", "bitcoin"),
    ('{"bitcoin":{"usd":1,"brl":2,"usd":-3}}', "non_positive", "usd"),
    ('{"bitcoin":{"usd":1,"brl":2}', "malformed_json", None),
    ("<html>502 Bad Gateway</html>", "malformed_json", None),
    (None, "malformed_json", None),
]

HISTORY_CASES = [
    ('{"usd_prices":[[2,1],[-1,1]],"brl_prices":[[2.5,5]]}', None, None, None),
    ("null", "not_object", None, None),
    ('{"usd_prices":[[1,1]]}', "missing_series", "brl_prices", None),
    ('{"usd_prices":null}', "series_not_array", "usd_prices", None),
    ('{"usd_prices":[]}', "empty_series", "usd_prices", None),
    ('{"usd_prices":[[1,1],[2,1,9]]}', "bad_pair", "usd_prices", 1),
    ('{"usd_prices":[[1,1]],"brl_prices":[[1,null]]}', "non_numeric", "brl_prices", 0),
    ('{"usd_prices":[[1,-2],"x"]}', "non_positive", "usd_prices", 0),
    ('{"usd_prices":[[1,1]],"brl_prices":[[1,"5"]]}', "non_numeric", "brl_prices", 0),
    ('{"usd_prices":[[1,1e13]],"brl_prices":[[1,5]]}', "out_of_range", "usd_prices", 0),
]


def test_spot_rules(spark):
    df = spark.createDataFrame([(p, "bitcoin") for p, _, _ in SPOT_CASES], "payload string, asset string")
    judged = validation.with_spot_error(df.withColumn("n", F.monotonically_increasing_id()), out="e").orderBy("n")
    got = [(r.e.error_code if r.e else None, r.e.error_field if r.e else None) for r in judged.collect()]
    assert got == [(c, f) for _, c, f in SPOT_CASES]


def test_history_rules(spark):
    df = spark.createDataFrame([(p,) for p, *_ in HISTORY_CASES], "payload string")
    judged = validation.with_history_payload_error(df.withColumn("n", F.monotonically_increasing_id()), out="e")
    rows = judged.orderBy("n").collect()
    got = [(r.e.error_code, r.e.error_field, r.e.error_index) if r.e else (None, None, None) for r in rows]
    assert got == [(c, f, i) for _, c, f, i in HISTORY_CASES]


def _landed(rid, currency, payload, at="2026-03-01 00:00:00"):
    when = dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc)
    return (rid, "feed", "market_chart", "bitcoin", currency, 1, when, payload)


def test_pairing_and_judging_history_responses(spark):
    rows = [
        _landed(1, "usd", '{"prices":[[1000,5.5],[2000,6]],"market_caps":[[1000,1]]}'),
        _landed(1, "brl", '{"prices":[[1000,27.5]]}'),
        _landed(1, "brl", '{"prices":[[1000,27.5]]}'),
        _landed(2, "usd", '{"prices":[[1000,5.5]]}'),
        _landed(3, "usd", '{"error":"rate limited"}'),
        _landed(3, "brl", '{"prices":[[1000,27.5]]}'),
        _landed(4, "usd", '{"prices":[[1000,5.5]'),
        _landed(4, "brl", '{"prices":[[1000,27.5]]}'),
        _landed(5, "usd", None),
        _landed(5, "brl", '{"prices":[[1000,1]]}'),
    ]
    df = spark.createDataFrame(rows, LANDED)
    judged = {r.request_id: r for r in ingest.judge_history(df).collect()}
    assert set(judged) == {1, 2, 3, 4, 5}
    assert judged[1].is_valid and judged[1].usd_points == 2
    assert judged[1].usd_prices == "[[1000,5.5],[2000,6]]" and judged[1].brl_prices == "[[1000,27.5]]"
    assert judged[1].payload == '{"usd_prices":[[1000,5.5],[2000,6]],"brl_prices":[[1000,27.5]],"days":1}'
    assert (judged[2].error_code, judged[2].error_field) == ("empty_series", "brl_prices")
    assert judged[2].brl_prices == "[]"
    assert (judged[3].error_code, judged[3].error_field) == ("empty_series", "usd_prices")
    assert judged[4].error_code == "malformed_json" and judged[4].usd_prices is None
    assert judged[5].error_code == "malformed_json"
    assert all(judged[i].usd_points == 0 for i in (2, 3, 4, 5))


def test_spot_judging_counts_each_request_once(spark):
    when = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    good = '{"bitcoin":{"usd":1,"brl":5}}'
    rows = [
        (10, "feed", "simple_price", "bitcoin", "usd,brl", None, when, good),
        (10, "feed", "simple_price", "bitcoin", "usd,brl", None, when, good),
        (11, "feed", "simple_price", "bitcoin", "usd,brl", None, when, "[]"),
    ]
    judged = ingest.judge_spot(spark.createDataFrame(rows, LANDED))
    got = {r.request_id: (r.is_valid, r.error_code) for r in judged.collect()}
    assert got == {10: (True, None), 11: (False, "not_object")}


@pytest.mark.parametrize("payload", ['{"bitcoin":{"usd":"5","brl":"6"}}', '{"bitcoin":{"usd":true,"brl":1}}'])
def test_numeric_looking_values_never_become_prices(spark, payload):
    from quoteforge.operators.silver import extract_realtime
    from quoteforge.schemas import RAW_REALTIME

    row = (1, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), payload, False, "bitcoin")
    out = extract_realtime(spark.createDataFrame([row], RAW_REALTIME)).first()
    assert out.btc_usd is None
