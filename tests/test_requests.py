"""Request admission and decoding on small made-up request rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from metricfold.functions import codecs
from metricfold.sources import requests as Q

KEY = "k9-synthetic-digest-key"
SCHEMA = ("seq bigint, ts timestamp, transport string, path string, body binary, content_encoding string, "
          "encrypted boolean, digest string, real_ip string, client_ip string")
TS = dt.datetime(2026, 3, 1, 12, 0, 0)


def req(seq, path, body=b"", transport="http", enc=None, encrypted=False, digest=None, real_ip="10.1.2.3"):
    if isinstance(body, str):
        body = body.encode("utf-8")
    return (seq, TS, transport, path, body, enc, encrypted, digest, real_ip, "192.0.2.1")


def digest(body: bytes) -> str:
    return hashlib.sha256(body + KEY.encode()).hexdigest()


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA)


def json_batches(df):
    rows = Q.decode_json_batches(Q.plain_http(df).where(~F.col("encrypted")))
    return sorted((r["seq"], r["pos"], r["id"], r["mtype"], r["delta"], r["value"], r["hash"], r["status"])
                  for r in rows.collect())


def test_json_batch_bodies(frame):
    rows = [
        req(1, "/updates/", '[{"id":"a","type":"gauge","value":1.5},{"ID":"b","TYPE":"counter","Delta":2}] trailing'),
        req(2, "/updates/", '{"id":"a","type":"gauge","value":1}'),                 # an object, not an array
        req(3, "/updates/", "[{'id':'a'}]"),                                        # single quotes
        req(4, "/updates/", '[{"id":"a","type":"counter","delta":1.5}]'),           # fractional delta
        req(5, "/updates/", '[null, {"id":" x ","hash":""}]'),
        req(6, "/updates/", "[]"),
        req(7, "/updates/", "null"),
        req(8, "/updates/", gzip.compress(b'[{"id":"z","type":"gauge","value":-0.0}]'), enc="gzip"),
        req(9, "/updates/", gzip.compress(b"[]"), enc="GZIP"),                      # not exactly gzip: not inflated
        req(10, "/updates/", b"not gzip", enc="gzip"),
        req(11, "/updates/", '[{"id":"a","type":"gauge","value":1e400}]'),         # beyond the double range
        req(12, "/updates/", '[{"id":5}]'),                                         # id must be a string
        req(13, "/updates/", '[{"id":"n","type":"gauge","value":-0}]'),
        req(14, "/updates/", '[{"id":"a","type":"gauge","value":%d}]' % (2**1024 - 1)),  # rounds beyond the doubles
        req(15, "/updates/", b"", enc="gzip"),                                      # no bytes are no gzip
    ]
    got = json_batches(frame(rows))
    assert (1, 0, "a", "gauge", None, 1.5, None, "ok") in got
    assert (1, 1, "b", "counter", 2, None, None, "ok") in got
    for seq in (2, 3, 4, 7, 9, 11, 12, 14):
        assert (seq, None, None, None, None, None, None, "malformed") in got, seq
    assert (5, 0, None, None, None, None, None, "ok") in got
    assert (5, 1, " x ", None, None, None, "", "ok") in got
    assert not [r for r in got if r[0] == 6]
    z = [r for r in got if r[0] == 13][0]
    assert z[5] == 0 and math.copysign(1.0, z[5]) == -1.0
    assert (15, None, None, None, None, None, None, "bad_encoding") in got
    z = [r for r in got if r[0] == 8][0]
    assert z[2] == "z" and math.copysign(1.0, z[5]) == -1.0
    assert (10, None, None, None, None, None, None, "bad_encoding") in got


def test_json_update_bodies(frame):
    rows = [req(1, "/update/", '{"id":"a","type":"gauge","value":2} {"ignored":'),
            req(2, "/update/", '[{"id":"a"}]'),
            req(3, "/update/", '{"Id":"b","Type":"counter","DELTA":9223372036854775807,"Hash":"h"}')]
    got = {r["seq"]: r for r in Q.decode_json_updates(Q.plain_http(frame(rows))).collect()}
    assert (got[1]["id"], got[1]["value"], got[1]["status"]) == ("a", 2.0, "ok")
    assert got[2]["status"] == "malformed" and got[2]["id"] is None
    assert (got[3]["delta"], got[3]["hash"]) == (9223372036854775807, "h")


def test_proto_batches_round_trip(frame):
    body = codecs.encode_proto_batch([(" cpu ", 0, 0, 1.25), ("n", 1, -7, 0.0), ("", 5, 3, 2.0)])
    rows = [req(1, "grpc:Update", body, transport="grpc"), req(2, "grpc:Update", body[:-3], transport="grpc"),
            req(3, "grpc:Update", b"", transport="grpc")]
    got = sorted((r["seq"], r["pos"], r["id"], r["mtype"], r["delta"], r["value"], r["status"])
                 for r in Q.decode_proto_batches(frame(rows)).collect())
    assert got[:3] == [(1, 0, "cpu", "gauge", None, 1.25, "ok"), (1, 1, "n", "counter", -7, None, "ok"),
                       (1, 2, "", "gauge", None, 2.0, "ok")]
    assert (2, None, None, None, None, None, "malformed") in got
    assert not [r for r in got if r[0] == 3]


@pytest.mark.parametrize("mtype,text,delta,value,status", [
    ("counter", "+5", 5, None, "ok"),
    ("counter", "1_000", None, None, "bad_value"),
    ("counter", "0x1F", None, None, "bad_value"),
    ("counter", " 5", None, None, "bad_value"),
    ("counter", "9223372036854775808", None, None, "bad_value"),
    ("counter", "-9223372036854775808", -9223372036854775808, None, "ok"),
    ("gauge", "1_000.5", None, 1000.5, "ok"),
    ("gauge", "1__0", None, None, "bad_value"),
    ("gauge", "1e400", None, None, "bad_value"),
    ("gauge", "1.5d", None, None, "bad_value"),
    ("gauge", "0x1p4", None, 16.0, "ok"),
    ("gauge", "-Infinity", None, float("-inf"), "ok"),
    ("gauge", ".5e1", None, 5.0, "ok"),
    ("gauge", "5.", None, 5.0, "ok"),
    ("Gauge", "1", None, 1.0, "ok"),
    ("histogram", "1", None, None, "bad_type"),
])
def test_path_values(frame, mtype, text, delta, value, status):
    path = f"/update/{mtype}/m1/{text}/"
    typed = Q.type_text_values(Q.path_updates(frame([req(1, path)]))).collect()[0]
    assert (typed["delta"], typed["value"], typed["status"]) == (delta, value, status)


def test_path_nan_and_missing_id(frame):
    rows = Q.type_text_values(Q.path_updates(frame([req(1, "/update/gauge/x/NaN"), req(2, "/update/gauge//1/")])))
    got = {r["seq"]: r for r in rows.collect()}
    assert math.isnan(got[1]["value"]) and got[1]["status"] == "ok"
    assert got[2]["status"] == "missing_id"


def test_path_segments_are_percent_decoded(frame):
    rows = [req(1, "/update/counter/a%20b/+5"), req(2, "/update/gauge/bad%zzid/1/"), req(3, "/update/gauge/x/1/extra/")]
    got = {r["seq"]: r for r in Q.read_path_updates(frame(rows)).collect()}
    assert (got[1]["id"], got[1]["text"]) == ("a b", "+5")
    assert got[2]["id"] == "bad%zzid"
    assert 3 not in got


@pytest.mark.parametrize("ip,kept", [
    ("10.0.0.1", True), (" 10.255.255.255\t", True), ("11.0.0.1", False), ("10.0.0", False),
    ("10.300.1.1", False), ("010.0.0.1", False), ("", False), (None, False), ("not-an-ip", False),
    ("fe80::1", False),
])
def test_subnet(frame, ip, kept):
    df = frame([req(1, "/", real_ip=ip)])
    assert (Q.filter_subnet(df, "10.0.0.0/8").count() == 1) is kept


def test_no_cidr_keeps_everything(frame):
    assert Q.filter_subnet(frame([req(1, "/", real_ip=None)]), None).count() == 1


def test_admission_order(frame):
    plain = b'[{"id":"a","type":"gauge","value":1}]'
    rows = [
        req(1, "/updates/", plain, digest=digest(plain)),
        req(2, "/updates/", plain, digest=digest(plain).upper()),
        req(3, "/updates/", plain, digest=None),
        req(4, "/updates/", b"", digest=None),
        req(5, "/updates/", b"junk", enc="gzip", real_ip="192.168.0.1"),
        req(6, "/updates/", b"junk", enc="gzip"),
        req(7, "/updates/", b"\x00\x00\x00\x01xy", encrypted=True),
        req(8, "/updates/", gzip.compress(plain), enc="gzip", digest=digest(plain)),
        req(9, "grpc:Update", b"\x01", transport="grpc", digest="whatever"),
    ]
    got = {r["seq"]: r["status"] for r in Q.admission_outcomes(frame(rows), "10.0.0.0/8", KEY).collect()}
    assert got == {1: "ok", 2: "bad_digest", 3: "bad_digest", 4: "ok", 5: "forbidden", 6: "bad_encoding",
                   7: "bad_envelope", 8: "ok", 9: "ok"}


def test_repeated_requests_count_once(frame):
    rows = [req(1, "/"), req(1, "/"), req(2, "/")]
    assert Q.admission_outcomes(frame(rows), "10.0.0.0/8", KEY).count() == 2


def test_lookups_from_bodies_and_paths(frame):
    rows = [req(1, "/value/", '{"id":" a ","type":" GAUGE "}'), req(2, "/value/", "{bad"),
            req(3, "/value/counter/x%2Fy/")]
    got = {r["seq"]: r for r in Q.lookups_from_requests(frame(rows)).collect()}
    assert (got[1]["mtype"], got[1]["id"], got[1]["status"]) == ("gauge", "a", "ok")
    assert (got[2]["mtype"], got[2]["status"]) == (None, "malformed")
    assert (got[3]["mtype"], got[3]["id"]) == ("counter", "x/y")


def test_sealed_bodies_open_and_tampered_ones_do_not(spark, frame):
    from metricfold.sources.bodies import protect

    # Made-up key wrapping for the test: the "wrapped" key is the data key itself.
    wrap = unwrap = (lambda c: c)
    plain = [(1, '[{"id":"a","type":"gauge","value":1}]'), (2, '[{"id":"b","type":"counter","delta":3}]')]
    sealed = protect(spark.createDataFrame(plain, "seq bigint, body string"), KEY, wrap=wrap).collect()
    rows = [req(r["seq"], "/updates/", r["body"], enc="gzip", encrypted=True, digest=r["digest"]) for r in sealed]
    bad = bytearray(gzip.decompress(sealed[0]["body"]))
    bad[-1] ^= 1
    rows.append(req(3, "/updates/", bytes(bad), encrypted=True, digest=sealed[0]["digest"]))
    adm = {r["seq"]: r for r in Q.admit(frame(rows), "10.0.0.0/8", KEY, unwrap).collect()}
    assert adm[1]["status"] == "ok" and bytes(adm[1]["body"]).decode() == plain[0][1]
    assert adm[2]["status"] == "ok" and bytes(adm[2]["body"]).decode() == plain[1][1]
    assert adm[3]["status"] == "bad_envelope"
    assert Q.admit(frame(rows[:1]), "10.0.0.0/8", KEY, None).collect()[0]["status"] == "bad_envelope"


def test_lookups_keep_encoding_failures_and_flag_sealed_bodies(frame):
    rows = [req(1, "/value/", b"not gzip", enc="gzip"),
            req(2, "/value/", b"\x00\x00\x00\x02ab" + b"\x01" * 40, encrypted=True),
            req(3, "/value/", gzip.compress(b'{"id":"a","type":"counter"}'), enc="gzip")]
    got = {r["seq"]: r for r in Q.lookups_from_requests(Q.plain_http(frame(rows))).collect()}
    assert (got[1]["status"], got[1]["id"]) == ("bad_encoding", None)
    assert (got[2]["status"], got[2]["id"]) == ("malformed", None)
    assert (got[3]["status"], got[3]["mtype"], got[3]["id"]) == ("ok", "counter", "a")


def test_open_envelopes_keeps_every_http_request(frame):
    rows = [req(1, "/updates/", b"[]"), req(2, "/updates/", b"junk", enc="gzip"),
            req(3, "/updates/", b"\x00\x00\x00\x01x", encrypted=True), req(4, "grpc:x", b"", transport="grpc")]
    got = {r["seq"]: (r["status"], r["body"]) for r in Q.open_envelopes(frame(rows), None).collect()}
    assert got == {1: ("ok", bytearray(b"[]")), 2: ("bad_encoding", None), 3: ("bad_envelope", None)}
