from pyspark.sql import Window
from pyspark.sql import functions as F

from unitledger.operators.sequence import with_neighbours


def test_split_neighbours_equal_plain_windows(spark):
    # made-up events: key 1 is hot (most rows), key 2 small, key 3 a single row; values include NULLs
    rows = [(1, i, None if i % 7 == 0 else i * 10) for i in range(500)]
    rows += [(2, i, i) for i in range(0, 40, 3)] + [(3, 5, 1)]
    df = spark.createDataFrame(rows, "k long, o long, v long").repartition(4)
    got = with_neighbours(df, "k", ["o"], F.floor(F.col("o") / 17), ["v"])
    w = Window.partitionBy("k").orderBy("o")
    plain = df.select("k", "o", "v", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                      (F.row_number().over(w) == 1).alias("is_first"))
    assert sorted(got.collect()) == sorted(plain.collect())
