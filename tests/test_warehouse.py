"""Warehouse writer settings (no database is started by the tests)."""

from pulseboard.sources.warehouse import WarehouseBatchSink, WarehouseConnection, delete_statement, table_exists, tagged


def test_options_come_from_parameters():
    # Made-up connection settings for the test.
    conn = WarehouseConnection("jdbc:postgresql://db.example:5432/wh", "writer", "not-a-real-secret", "org.postgresql.Driver")
    opts = conn.jdbc_options("fact_sales", writers=4, batch_size=500)
    assert opts == {
        "url": "jdbc:postgresql://db.example:5432/wh",
        "dbtable": "fact_sales",
        "numPartitions": "4",
        "batchsize": "500",
        "user": "writer",
        "password": "not-a-real-secret",
        "driver": "org.postgresql.Driver",
    }


def test_rows_are_tagged(spark):
    df = spark.createDataFrame([(1,), (2,)], "row_id long")
    assert {r["batch_tag"] for r in tagged(df, "q:7").collect()} == {"q:7"}
    assert delete_statement("fact_sales") == "DELETE FROM fact_sales WHERE batch_tag = ?"


def test_batch_sink_tags_by_query_and_batch(spark):
    calls = []
    sink = WarehouseBatchSink(WarehouseConnection("jdbc:none"), "fact_sales", "sales", delete=lambda conn, spark, *what: calls.append(what))
    try:
        sink(spark.createDataFrame([(1,)], "row_id long"), 3)
    except Exception:
        pass  # no database: only the replace step is observed
    assert calls == [("fact_sales", "sales:3")]


class Metadata:
    """Stands in for the JDBC metadata of a database that stores names in upper case."""

    def getTables(self, catalog, schema, name, types):
        found = (schema, name) in {(None, "FACT_SALES"), ("WH", "FACT_TWEETS")}
        return type("Rows", (), {"next": lambda self: found})()


def test_a_new_table_has_nothing_to_delete():
    assert table_exists(Metadata(), "fact_sales")
    assert table_exists(Metadata(), "wh.fact_tweets")
    assert not table_exists(Metadata(), "fact_tweets")


def test_kafka_topic_options():
    from pulseboard.sources.topics import TopicSource, kafka_options

    opts = kafka_options(TopicSource("cs_tweets", bootstrap_servers="broker:9092"), maxOffsetsPerTrigger=30, minPartitions=64)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "cs_tweets",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "30",
        "minPartitions": "64",
    }
