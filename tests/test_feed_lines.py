"""Reports over raw delivered lines against reference SQL, plus the line rules."""

from pyspark.sql import functions as F

from railpulse.functions.csvline import field_count, raw_fields, unquote
from railpulse.operators import feedlines
from railpulse.plans import ingest
from tests.compare import assert_same


def test_field_rules(spark):
    # made-up lines covering quoting cases
    lines = ['a,b,c', 'a,"b,c",d', '"x ""y"" z",2', 'a,"open', 'a,b"c,d', '', '"q"x,1', 'a,,']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.n, r.f) for r in df.select(field_count(F.col("line")).alias("n"),
                                         raw_fields(F.col("line")).alias("f")).collect()]
    assert [n for n, _ in got] == [3, 3, 2, None, 3, 1, None, 3]
    values = df.select(F.transform(raw_fields(F.col("line")), unquote).alias("v")).collect()
    assert values[1].v == ["a", "b,c", "d"] and values[2].v == ['x "y" z', "2"]
    assert values[7].v == ["a", None, None]


def test_malformed_lines_and_header_drift(spark, odd):
    assert_same(ingest.malformed_feed_lines(spark, odd), odd, feedlines.MALFORMED_FEED_LINES_SQL)
    assert_same(ingest.header_drift_report(spark, odd), odd, feedlines.HEADER_DRIFT_REPORT_SQL)


def test_long_lines_need_no_deep_stack(spark):
    from railpulse.functions.csvline import field_count
    from pyspark.sql import functions as F

    long_lines = ['"' + "x" * 100_000 + '",1', "," * 100_000, '"' + '""' * 50_000 + '"', '"' + "y" * 100_000]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(long_lines)], "n int, line string")
    assert {r.n: r.c for r in df.select("n", field_count(F.col("line")).alias("c")).collect()} == {0: 2, 1: 100_001, 2: 1, 3: None}
