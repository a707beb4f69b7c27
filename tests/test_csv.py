"""Multi-line CSV: exact round trip of awkward values and ragged rows."""

from collections import Counter

from pyspark.sql import functions as F

from reelbeam.sources.csv import read_csv, write_csv
from reelbeam.sources.tables import CATALOG_COLUMNS, read_catalog
from tests.support import assert_same, rows_of
from reelbeam.plans.catalog import CSV_ROUND_TRIP_SQL


def test_round_trip_of_awkward_values(spark, scratch):
    values = [
        "line one\nline two", "crlf\r\nend", 'say "hi"', " padded ", "\ttab", "comma, inside", "　indent", "",
        None, '"', "lone\rcr", "emoji 🎬", "trailing\n",
    ]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, v string")
    write_csv(df.repartition(3), f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv")
    assert back.columns == ["id", "v"]
    expected = Counter((str(i), v if v != "" else None) for i, v in enumerate(values))
    assert Counter(rows_of(back)) == expected


def test_catalog_round_trip(spark, odd, scratch):
    write_csv(read_catalog(spark, odd), f"{scratch}/catalog")
    back = read_csv(spark, f"{scratch}/catalog")
    assert back.columns == CATALOG_COLUMNS
    assert_same(back, odd, CSV_ROUND_TRIP_SQL)


def test_ragged_rows(spark, scratch):
    path = f"{scratch}/ragged.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('a,b,c\n1,2,3\n4,5\n6,7,8,9\n"x\ny",z,w\n')
    got = rows_of(read_csv(spark, path).orderBy("a"))
    assert got == [("1", "2", "3"), ("4", "5", None), ("6", "7", "8"), ("x\ny", "z", "w")]


def test_inferred_types(spark, scratch):
    df = spark.createDataFrame([("1", "2.5", "x"), ("3", "4", "y")], "a string, b string, c string")
    write_csv(df, f"{scratch}/typed")
    inferred = read_csv(spark, f"{scratch}/typed", infer=True)
    assert dict(inferred.dtypes) == {"a": "int", "b": "double", "c": "string"}
    assert inferred.agg(F.sum("a")).first()[0] == 4
