"""Uploaded files held as text in a column: CSV and JSON decoding with built-in functions.

Each payload is one row, so decoding is a per-row expression that Spark runs
in parallel across payloads; records are then exploded. No Python runs.

CSV: fields are separated by commas and records by line breaks (CR LF, LF or
CR). A field that starts with a double quote runs to its closing quote, holds
separators literally and doubles its quotes; a quote anywhere else is plain
text. Any character may occur in a field.

JSON: records are parsed into VARIANTs one by one, so only a single record is
bound by that type's size. JSON value types (integer, number, string) are read
from the variant's own type, so ``"12"`` is not an integer and ``12`` is not a
string. Of a key that an object repeats, the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import na_to_null
from ordermill.schema import RAW_FIELDS

BOM = "\ufeff"

# A quoted field (its closing quote may be missing at the end of the text, and text may follow it) or a plain one.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"[^,\r\n]*+|\z)|[^,\r\n]*+)'
CSV_RECORD = rf"(?:\r\n|[\r\n])({CSV_FIELD}(?:,{CSV_FIELD})*+)"
CSV_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)'


def csv_records(content: Column, drop_bom: bool = True) -> Column:
    """CSV text -> array of records, each an array of field texts; blank lines are dropped."""
    text = F.regexp_replace(content, f"^{BOM}", "") if drop_bom else content
    # Every record then follows a line break, and every field a comma.
    records = F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(CSV_RECORD), F.lit(1))

    def value(field: Column) -> Column:
        quoted = F.regexp_extract(field, CSV_QUOTED, 1)
        after = F.substring(field, F.length(quoted) + F.lit(3), F.length(field))
        return F.when(field.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), after)).otherwise(field)

    def fields(record: Column) -> Column:
        found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CSV_FIELD})"), F.lit(1))
        return F.transform(found, value)

    return F.transform(F.filter(records, lambda r: r != ""), fields)


def csv_payload_records(
    payloads: DataFrame,
    drop_bom: bool = True,
    keep: tuple[str, ...] = ("payload_id",),
) -> DataFrame:
    """Header and data records of each CSV payload, before binding.

    Columns: ``keep`` columns, ``header`` (array of names), ``records``
    (array of field arrays, the header excluded), ``too_long`` (a record has
    more fields than the header).
    """
    recs = csv_records(F.col("content"), drop_bom)
    return payloads.select(*keep, recs.alias("_r")).select(
        *keep,
        F.col("_r")[0].alias("header"),
        F.slice(F.col("_r"), 2, F.greatest(F.size("_r") - 1, F.lit(0))).alias("records"),
    ).withColumn(
        "too_long",
        F.coalesce(F.exists("records", lambda r: F.size(r) > F.size(F.col("header"))), F.lit(False)),
    )


def bind_fields(header: Column, record: Column, names=RAW_FIELDS) -> list[Column]:
    """Values of ``names`` in a record by header position (null when the column is absent or the record is short)."""
    out = []
    for name in names:
        pos = F.array_position(header, F.lit(name))
        out.append(F.when(pos > 0, F.try_element_at(record, pos.cast("int"))).alias(name))
    return out


def parse_csv_payloads(payloads: DataFrame, na_tokens: bool = True) -> tuple[DataFrame, DataFrame]:
    """Order rows of every ``csv`` payload, values as text.

    Returns (rows, rejected). Rows: payload_id, record_no from 1, the six
    order columns (absent header columns are null). With ``na_tokens`` the
    missing-value tokens become null. A payload with any record longer than
    its header yields no rows and is listed in ``rejected``.
    """
    csv = csv_payload_records(payloads.where(F.col("format") == "csv"))
    rejected = csv.where("too_long").select("payload_id", F.lit("too many fields on a line").alias("reason"))
    rows = csv.where(~F.col("too_long")).select(
        "payload_id", "header", F.posexplode("records").alias("_i", "_rec")
    )
    bound = rows.select(
        "payload_id", (F.col("_i") + 1).cast("bigint").alias("record_no"), *bind_fields(F.col("header"), F.col("_rec"))
    )
    if na_tokens:
        bound = bound.select("payload_id", "record_no", *[na_to_null(F.col(c)).alias(c) for c in RAW_FIELDS])
    return bound, rejected


# Strict JSON, with strings of any length.
JSON_READ = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def _whole_json(spark: SparkSession, text: Column, kind: str, end: str) -> Column:
    """``text`` as one JSON value of type ``kind``, or null.

    The parser stops after the first value it has read, so the text is put in
    an array before an end mark: anything after the value then breaks the
    array or adds to it.
    """
    # Without this setting an object that repeats a key is an error.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f", {end}]")), f"array<{kind}>", JSON_READ)
    return F.get(F.get(F.filter(F.array(both), lambda x: F.size(x) == 2), F.lit(0)), F.lit(0))


def json_array(spark: SparkSession, text: Column) -> Column:
    """The elements of a JSON array as VARIANTs; null when ``text`` is no valid array."""
    return _whole_json(spark, text, "array<variant>", '["end"]')


def json_value(spark: SparkSession, text: Column) -> Column:
    """A JSON text as VARIANT; null when it is not valid."""
    return _whole_json(spark, text, "variant", '"end"')


def are_objects(elements: Column) -> Column:
    """Whether an array of VARIANTs is there and holds objects only."""
    return F.coalesce(
        F.forall(elements, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))), F.lit(False)
    )


def json_records(payloads: DataFrame, keep: tuple[str, ...] = ("payload_id",), text: str = "content") -> DataFrame:
    """Objects of JSON-array texts, one row each, with ``record_no`` from 1.

    A text that is not valid JSON or not an array of objects yields no rows.
    Column ``record`` holds each object as a VARIANT.
    """
    parsed = payloads.select(*keep, json_array(payloads.sparkSession, F.col(text)).alias("_arr"))
    return parsed.where(are_objects(F.col("_arr"))).select(*keep, F.posexplode("_arr").alias("_i", "record")).select(
        *keep, (F.col("_i") + 1).cast("bigint").alias("record_no"), "record"
    )


def _field(record: Column, name: str) -> Column:
    return F.variant_get(record, f"$.{name}", "variant")


def typed_order_fields(record: Column) -> list[Column]:
    """The six order fields of a JSON object by JSON value type.

    order_id and quantity: JSON integers that fit bigint, else null; price:
    any JSON number as double, else null; product, category, created_at:
    JSON strings, else null. Absent keys are null.
    """

    def of_type(name: str, accept) -> Column:
        v = _field(record, name)
        return F.when(accept(F.schema_of_variant(v)), v)

    def integer(t: Column) -> Column:
        return t == "BIGINT"

    def number(t: Column) -> Column:
        return (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")

    def string(t: Column) -> Column:
        return t == "STRING"

    return [
        F.try_variant_get(of_type("order_id", integer), "$", "bigint").alias("order_id"),
        F.try_variant_get(of_type("product", string), "$", "string").alias("product"),
        F.try_variant_get(of_type("category", string), "$", "string").alias("category"),
        F.try_variant_get(of_type("quantity", integer), "$", "bigint").alias("quantity"),
        F.try_variant_get(of_type("price", number), "$", "double").alias("price"),
        F.try_variant_get(of_type("created_at", string), "$", "string").alias("created_at"),
    ]


def has_field(record: Column, name: str) -> Column:
    """Whether the object carries the key (a JSON null counts as carried)."""
    return _field(record, name).isNotNull()


def parse_json_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed order rows of every ``json`` payload.

    Returns (rows, rejected). Rows: payload_id, record_no from 1 and the six
    typed fields. ``rejected`` lists payloads of another format (reason
    ``format``) and json payloads that are not a valid array of objects
    (reason ``unparseable``).
    """
    json_payloads = payloads.where(F.col("format") == "json")
    rows = json_records(json_payloads).select("payload_id", "record_no", *typed_order_fields(F.col("record")))
    other = payloads.where(~F.coalesce(F.col("format") == "json", F.lit(False))).select(
        "payload_id", F.lit("format").alias("reason")
    )
    parsed = json_payloads.select("payload_id", json_array(payloads.sparkSession, F.col("content")).alias("_arr"))
    broken = parsed.where(~are_objects(F.col("_arr"))).select("payload_id", F.lit("unparseable").alias("reason"))
    return rows, other.unionByName(broken)


def _json_typed_sql(rec: str) -> str:
    ints = "('BIGINT', 'UBIGINT')"
    nums = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

    def of(name: str, types: str, cast: str) -> str:
        return (
            f"CASE WHEN json_type({rec}, '$.\"{name}\"') IN {types} "
            f"THEN TRY_CAST(json_extract({rec}, '$.\"{name}\"') AS {cast}) END AS {name}"
        )

    def text(name: str) -> str:
        return (
            f"CASE WHEN json_type({rec}, '$.\"{name}\"') = 'VARCHAR' "
            f"THEN json_extract_string({rec}, '$.\"{name}\"') END AS {name}"
        )

    return ", ".join(
        [
            of("order_id", ints, "BIGINT"),
            text("product"),
            text("category"),
            of("quantity", ints, "BIGINT"),
            of("price", nums, "DOUBLE"),
            text("created_at"),
        ]
    )


# Reference SQL (DuckDB): the objects of JSON-array texts in ``{payloads}``
# (payload_id, received_at, content), one row each as ``rec``; texts that are
# not arrays of objects give no rows.
JSON_ARRAY_OBJECTS_SQL = """
WITH p AS (SELECT payload_id, received_at, CAST(json_extract(content, '$[*]') AS JSON[]) AS arr FROM {payloads}
           WHERE json_valid(content) AND json_type(content) = 'ARRAY'),
ok AS (SELECT * FROM p WHERE list_bool_and(list_transform(arr, lambda x: json_type(x) = 'OBJECT')) OR len(arr) = 0)
SELECT payload_id, received_at, CAST(generate_subscripts(arr, 1) AS BIGINT) AS record_no, unnest(arr) AS rec FROM ok"""

# Reference SQL (DuckDB): typed records of JSON-array texts in ``{payloads}``.
JSON_ARRAY_RECORDS_SQL = f"""
SELECT payload_id, record_no, {_json_typed_sql('rec')} FROM ({JSON_ARRAY_OBJECTS_SQL})"""


def _json_typed_with_presence_sql() -> str:
    present = ", ".join(f"json_extract(rec, '$.\"{c}\"') IS NOT NULL AS h_{c}" for c in RAW_FIELDS)
    return f"SELECT payload_id, received_at, record_no, {_json_typed_sql('rec')}, {present} FROM ({JSON_ARRAY_OBJECTS_SQL})"


# Reference SQL (DuckDB): typed records plus ``h_<field>`` flags for keys the object carries.
JSON_TYPED_PRESENCE_SQL = _json_typed_with_presence_sql()

# Reference SQL (DuckDB): typed JSON Lines records of texts in ``{payloads}``; line_no counts every line.
JSON_LINES_RECORDS_SQL = f"""
WITH l AS (SELECT payload_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
           FROM (SELECT payload_id, string_split(content, chr(10)) AS lines FROM {{payloads}})),
c AS (SELECT payload_id, line_no, regexp_replace(line, chr(13) || '$', '') AS line FROM l)
SELECT payload_id, CAST(line_no AS BIGINT) AS line_no, {_json_typed_sql('line')}
FROM c WHERE json_valid(line) AND json_type(line) = 'OBJECT'"""
