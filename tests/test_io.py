"""Readers and writers: round trips, failure on malformed input, encryption."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.functions.crypto import decrypt_line, encrypt_line
from rivulet.sinks.topics import json_records, upsert_records
from rivulet.sources.topics import transcode_csv_to_json

# Made-up keys, used only by these tests.
KEY = b"0123456789abcdef0123456789abcdef"
OTHER_KEY = b"fedcba9876543210fedcba9876543210"


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_text(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def test_upsert_keys_keep_their_spaces(spark):
    rows = spark.createDataFrame([(" a ", 1), ("a", 2)], "k string, n int")
    assert sorted(r.key for r in upsert_records(rows, ["k"], ["n"]).collect()) == [" a ", "a"]


def test_encryption_round_trip_and_wrong_key(spark):
    values = ["a:1", "", "長いé text " * 40, "k,3"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    enc = df.select(encrypt_line(F.col("value"), KEY).alias("line"))
    lines = [r.line for r in enc.collect()]
    assert all("\n" not in line and "\r" not in line for line in lines)
    back = enc.select(decrypt_line(F.col("line"), KEY).alias("v"), decrypt_line(F.col("line"), OTHER_KEY).alias("w"))
    rows = back.collect()
    assert sorted(r.v for r in rows) == sorted(values)
    assert all(r.w is None for r in rows)


def test_equal_plaintexts_get_different_ciphertexts(spark):
    df = spark.createDataFrame([("same",), ("same",)], "value string")
    lines = {r.line for r in df.select(encrypt_line(F.col("value"), KEY).alias("line")).collect()}
    assert len(lines) == 2


def test_csv_to_json_keeps_nulls(spark):
    records = spark.createDataFrame([("10,ACCOUNTING,",), ("20,,DALLAS",)], "value string")
    out = transcode_csv_to_json(records, "deptno BIGINT, dname STRING, loc STRING", key="deptno")
    got = {r.deptno: r.value for r in out.collect()}
    assert got == {10: '{"deptno":10,"dname":"ACCOUNTING","loc":null}', 20: '{"deptno":20,"dname":null,"loc":"DALLAS"}'}


def test_upsert_records_have_csv_key_and_json_value(spark):
    df = spark.createDataFrame([(20, 7)], "deptno long, sumsale long")
    row = upsert_records(df, ["deptno"], ["deptno", "sumsale"]).first()
    assert (row.key, row.value) == ("20", '{"deptno":20,"sumsale":7}')
    assert json_records(df, ["deptno"]).first().value == '{"deptno":20}'
