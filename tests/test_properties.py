"""Properties: numbering matches a global row number, splits are stable and complete."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from secondlife.operators import features
from secondlife.operators.numbering import number_rows


def test_bucketed_numbering_equals_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("b"), (F.col("id") * 7919 % 5000).alias("k"))
    got = number_rows(df, [F.col("k")], [F.col("b")]).select("b", "k", "position")
    want = df.select("b", "k", F.row_number().over(Window.orderBy("b", "k")).alias("position"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_random_split_independent_of_partitioning(spark):
    a = features.random_split(spark.range(0, 20000).withColumnRenamed("id", "unit_id").repartition(3))
    b = features.random_split(spark.range(0, 20000).withColumnRenamed("id", "unit_id").repartition(11))
    assert a.exceptAll(b).count() == 0
    share = a.filter("split = 'test'").count() / 20000
    assert abs(share - 0.2) < 0.01
    other = features.random_split(spark.range(0, 20000).withColumnRenamed("id", "unit_id"), seed=7)
    assert other.exceptAll(a).count() > 0
