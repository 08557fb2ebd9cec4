import csv
import io
import json
import random

from pyspark.sql import functions as F

from ordermill.functions.text import NA_TOKENS
from ordermill.sources.payloads import csv_records, json_records, parse_csv_payloads, parse_json_payloads, typed_order_fields

UPLOADS = "payload_id long, received_at timestamp_ntz, file_name string, format string, content string"
FIELDS = ["order_id", "product", "category", "quantity", "price", "created_at"]

# Made-up uploads: quoting, CR LF, a byte-order mark, blank lines, short and long lines.
CSV_TEXTS = [
    'order_id,product,quantity,price\r\n1,"Mug, ""big""",2,3.50\r\n\r\n2,"two\nlines",1,1\r\n',
    "\ufeffproduct,order_id,price,quantity,note\n Lamp ,7,1.015,3,x\n8,NA\n",
    "order_id,product,quantity,price\n1,a,1,1,EXTRA\n",
    'order_id,product,quantity,price,category\n5,"",1,2.5,\n6,"""",1,2.5,"Home"',
    "product,order_id,price,quantity\n Lamp ,7,1.015,3\n8,NA\n",
]


def python_rows(pid, text):
    if text.startswith("\ufeff"):
        text = text[1:]
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    header, data = recs[0], recs[1:]
    if any(len(d) > len(header) for d in data):
        return None
    out = []
    for i, d in enumerate(data, 1):
        d = d + [None] * (len(header) - len(d))
        m = dict(zip(header, d))
        out.append((pid, i, *[None if m.get(f) in NA_TOKENS else m.get(f) for f in FIELDS]))
    return out


def test_csv_decoding_matches_python_csv(spark):
    df = spark.createDataFrame([(i, None, "f.csv", "csv", t) for i, t in enumerate(CSV_TEXTS)], UPLOADS)
    rows, rejected = parse_csv_payloads(df)
    expected, expected_rejected = [], []
    for i, t in enumerate(CSV_TEXTS):
        r = python_rows(i, t)
        if r is None:
            expected_rejected.append(i)
        else:
            expected += r
    assert sorted(tuple(r) for r in rows.collect()) == sorted(expected)
    assert [r["payload_id"] for r in rejected.collect()] == expected_rejected


def test_csv_decoding_on_real_uploads(spark, small_dir):
    uploads = spark.read.parquet(f"{small_dir}/upload_payloads.parquet")
    rows, _ = parse_csv_payloads(uploads)
    expected = []
    for r in uploads.where("format = 'csv'").collect():
        expected += python_rows(r["payload_id"], r["content"]) or []
    assert sorted(tuple(r) for r in rows.collect()) == sorted(expected)


def test_json_types(spark):
    # Made-up JSON uploads: numbers as text, a float id, a cut-off payload, a non-object element.
    docs = [
        '[{"order_id": 1, "product": "A", "quantity": "2", "price": 1.5, "category": null}, {"order_id": 1.0, "product": 5, "price": 2}]',
        '[{"order_id": 3',
        '[1, {"order_id": 4}]',
        '{"order_id": 5}',
    ]
    df = spark.createDataFrame([(i, None, "f.json", "json", d) for i, d in enumerate(docs)] + [(9, None, "f.csv", "csv", "a")], UPLOADS)
    rows, rejected = parse_json_payloads(df)
    assert sorted(tuple(r) for r in rows.collect()) == [
        (0, 1, 1, "A", None, None, 1.5, None),
        (0, 2, None, None, None, None, 2.0, None),
    ]
    assert {(r["payload_id"], r["reason"]) for r in rejected.collect()} == {(1, "unparseable"), (2, "unparseable"), (3, "unparseable"), (9, "format")}
    for d in docs[:1]:
        assert len(json.loads(d)) == 2


def test_csv_keeps_any_character_and_stray_quotes(spark):
    pieces = ["a", '"', ",", "\n", "\r\n", chr(0xE000), chr(0xE001), '27" monitor', "é", " ", '""', '"x,y"', "\\"]
    rng = random.Random(3)
    texts = ["order_id,product\n" + "".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    for row in df.select("id", csv_records(F.col("t")).alias("r")).collect():
        expected = [r for r in csv.reader(io.StringIO(texts[row["id"]], newline="")) if r]
        assert row["r"] == expected, texts[row["id"]]


def test_json_records_of_any_size_and_with_repeated_keys(spark):
    long = F.repeat(F.lit("x"), 70_000_000)
    texts = spark.range(1).select(
        F.lit(1).alias("payload_id"),
        F.concat(F.lit('[{"product":"'), long, F.lit('"},{"product":"'), long, F.lit('"}]')).alias("content"),
    )
    odd = ['[{"order_id":1,"order_id":2},{}]', '[{"order_id":1}] x', '[{"order_id":1}],[{"order_id":2}]', "[1]", None]
    texts = texts.unionByName(spark.createDataFrame([(i + 2, t) for i, t in enumerate(odd)], "payload_id int, content string"))
    rows = json_records(texts).select("payload_id", "record_no", *typed_order_fields(F.col("record")))
    got = rows.select("payload_id", "record_no", "order_id", F.length("product")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, None, 70_000_000), (1, 2, None, 70_000_000), (2, 1, 2, None), (2, 2, None, None)]
