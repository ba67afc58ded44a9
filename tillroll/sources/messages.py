"""Topic records: decode JSON payloads into typed events with a quarantine, and
publish events as keyed, registry-framed JSON messages.

Records are ``(key, value, topic, partition, offset, timestamp, ...)`` as a
Kafka source gives them with string key and value. Decoding stays in Spark's
JSON reader: the payload is parsed twice, typed and as a raw map, and a field
is wrong-typed exactly when the typed value is NULL but the raw one is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.schemas import EVENT_COLUMNS, ITEM_SCHEMA

_CORRUPT = "_corrupt"
_TYPED = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("InvoiceDate", T.LongType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("OrderList", T.ArrayType(ITEM_SCHEMA)),
    T.StructField(_CORRUPT, T.StringType()),
])
# Permissive parsing keeps the fields that convert and puts the raw text in
# the corrupt-record field whenever any value has the wrong JSON type (a
# string or fraction where an integer belongs, an integer beyond 32 bits).
# Strict JSON: no single quotes, no NaN or Infinity tokens.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Milliseconds of the years 1 to 9999, the range of a timestamp.
DATE_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

DECODED_COLUMNS = EVENT_COLUMNS + ["partition", "offset", "timestamp"]
QUARANTINE_COLUMNS = ["partition", "offset", "value", "Reason"]


def _bad_item(item: Column) -> Column:
    return (item.isNull() | item["StockCode"].isNull() | item["Quantity"].isNull()
            | item["UnitPrice"].isNull())


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the typed event ``_t`` and ``Reason`` (NULL for a well-formed record).

    The parser stops after the first JSON value, so what follows it in a record would go
    unseen. Therefore the value must also parse as the only element of an array and as the
    value of a field, each with another field behind it: text that closes one of the two
    wrappers early breaks the other. ``inline`` keeps the optimizer from repeating the parses.
    """
    element = F.from_json(F.concat(F.lit('{"v":['), "value", F.lit('],"end":1}')),
                          "v array<string>, end int")
    field = F.from_json(F.concat(F.lit('{"v":'), "value", F.lit(',"end":1}')), "v string, end int")
    alone = (F.size(element["v"]) == 1) & (element["end"] == 1) & (field["end"] == 1)
    parsed = messages.select("*", F.inline(F.array(F.struct(
        F.from_json("value", _TYPED, _JSON_OPTIONS).alias("_t"),
        F.coalesce(alone, F.lit(False)).alias("_alone")))))
    t = F.col("_t")
    nothing = (t["InvoiceNo"].isNull() & t["InvoiceDate"].isNull() & t["Country"].isNull()
               & t["OrderList"].isNull())
    reason = (F.when(t.isNull() | ~F.col("_alone") | (t[_CORRUPT].isNotNull() & nothing), F.lit("unparseable JSON"))
              .when(t[_CORRUPT].isNotNull(), F.lit("value of the wrong type"))
              .when(t["InvoiceNo"].isNull(), F.lit("missing InvoiceNo"))
              .when(t["Country"].isNull(), F.lit("missing Country"))
              .when(t["OrderList"].isNull(), F.lit("missing OrderList"))
              .when(t["InvoiceDate"].isNull(), F.lit("missing InvoiceDate"))
              .when(~t["InvoiceDate"].between(*DATE_RANGE), F.lit("InvoiceDate out of range"))
              .when(F.exists(t["OrderList"], _bad_item), F.lit("malformed item")))
    return parsed.withColumn("Reason", reason).drop("_alone")


def decoded_events(parsed: DataFrame,
                   kept: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Well-formed records as typed events plus the record's ``kept`` columns."""
    return parsed.filter(F.col("Reason").isNull()).select(
        F.col("_t.InvoiceNo").alias("InvoiceNo"),
        F.timestamp_millis(F.col("_t.InvoiceDate")).alias("InvoiceDate"),
        F.col("_t.CustomerID").alias("CustomerID"), F.col("_t.Country").alias("Country"),
        F.col("_t.OrderList").alias("OrderList"), *kept)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("Reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def decode_messages(messages: DataFrame) -> DataFrame:
    return decoded_events(parse_messages(messages))


def distinct_records(messages: DataFrame) -> DataFrame:
    """A retry repeats a record's key and value at a later offset: keep one."""
    return (messages.withColumn("_digest", F.sha2("value", 256))
            .dropDuplicates(["key", "_digest"]).drop("_digest"))


# Publishing: one keyed message per event, value framed for a schema registry.
DEFAULT_SCHEMA_ID = 1


def publish_events(events: DataFrame, topic: str = "retail-invoices",
                   schema_id: int = DEFAULT_SCHEMA_ID) -> DataFrame:
    """Messages (topic, key, value): key InvoiceNo, value the framed JSON event.

    The frame is a zero byte and the schema's number in four bytes. The result can be
    written with ``write.format("kafka")`` where a Kafka connector is available, or
    stored as files.
    """
    frame = F.unhex(F.lit(f"00{schema_id:08x}"))
    body = F.to_json(F.struct("InvoiceNo", F.unix_millis("InvoiceDate").alias("InvoiceDate"),
                              "CustomerID", "Country", "OrderList"))
    return events.select(F.lit(topic).alias("topic"), F.col("InvoiceNo").alias("key"),
                         F.concat(frame, F.encode(body, "UTF-8")).alias("value"))


def read_published(messages: DataFrame) -> DataFrame:
    """Typed events back from framed JSON messages."""
    text = F.decode(F.expr("substring(value, 6)"), "UTF-8")
    return decoded_events(parse_messages(messages.select(text.alias("value"))), kept=())


def kafka_records(spark, servers: str, topic: str, starting_offsets: str = "earliest",
                  stream: bool = True) -> DataFrame:
    """Topic records from Kafka with string key and value, ready for ``parse_messages``.

    Needs Spark's Kafka connector on the classpath. For framed values,
    use ``read_published`` on the binary value instead.
    """
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return df.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                     "partition", "offset", "timestamp", "timestampType")


# Reference SQL (DuckDB) for decoding: the same validity rules written with
# DuckDB's JSON functions.
DECODED_EVENTS_SQL = r"""
WITH c AS (
  SELECT *,
    json_valid(value) AND json_type(value) = 'OBJECT'
    AND coalesce(json_type(value, '$.InvoiceNo'), 'NULL') <> 'NULL'
    AND coalesce(json_type(value, '$.Country'), 'NULL') <> 'NULL'
    AND json_type(value, '$.InvoiceDate') IN ('BIGINT', 'UBIGINT')
    AND json_type(value, '$.OrderList') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(value, '$.OrderList[*]'), lambda x:
          json_type(x) = 'OBJECT'
          AND coalesce(json_type(x, '$.StockCode'), 'NULL') <> 'NULL'
          AND json_type(x, '$.Quantity') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(x, '$.Quantity') AS INTEGER) IS NOT NULL
          AND json_type(x, '$.UnitPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))), true) AS ok
  FROM event_messages)
SELECT json_extract_string(value, '$.InvoiceNo') AS InvoiceNo,
       epoch_ms(CAST(json_extract_string(value, '$.InvoiceDate') AS BIGINT)) AS InvoiceDate,
       json_extract_string(value, '$.CustomerID') AS CustomerID,
       json_extract_string(value, '$.Country') AS Country,
       list_transform(json_extract(value, '$.OrderList[*]'), lambda x: {
         'StockCode': json_extract_string(x, '$.StockCode'),
         'Description': json_extract_string(x, '$.Description'),
         'Quantity': CAST(json_extract_string(x, '$.Quantity') AS INTEGER),
         'UnitPrice': CAST(json_extract_string(x, '$.UnitPrice') AS FLOAT)}) AS OrderList,
       partition, "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM c WHERE ok
"""

LANDED_EVENTS_SQL = r"""
WITH d AS (SELECT * FROM (""" + DECODED_EVENTS_SQL.replace(
    "FROM event_messages)", "FROM (SELECT DISTINCT ON (key, value) * FROM event_messages))") + r"""))
SELECT InvoiceNo, InvoiceDate, CustomerID, Country, OrderList, CAST(year(InvoiceDate) AS INTEGER) AS year FROM d
"""
