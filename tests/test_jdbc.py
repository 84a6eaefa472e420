"""JDBC sink and source against an embedded, in-memory Derby database (in-process, no server)."""

from marketlens.sinks.jdbc import append_jdbc
from marketlens.sources.jdbc import read_jdbc_table

URL = "jdbc:derby:memory:marketlens_test;create=true"
PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_append_then_read_with_pushed_filter(spark):
    rows = [(1, "可乐", 2), (2, "手机", 7), (3, "USB", 1)]
    df = spark.createDataFrame(rows, "id int, word string, number bigint")
    props = {**PROPERTIES, "createTableColumnTypes": "word VARCHAR(64)"}
    append_jdbc(df, URL, "hot_word_append", props)
    append_jdbc(df.limit(1), URL, "hot_word_append", props)
    stored = read_jdbc_table(spark, URL, "hot_word_append", properties=PROPERTIES)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(rows + rows[:1])
    found = read_jdbc_table(spark, URL, "hot_word_append", where="number > 1", properties=PROPERTIES)
    assert "GreaterThan(number,1)" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.word for r in found.collect()) == ["可乐", "可乐", "手机"]
