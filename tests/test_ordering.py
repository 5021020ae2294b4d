import random

from pyspark.sql import functions as F

from drillyard.functions.ordering import global_position


def test_global_position_equals_a_sorted_enumeration(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1, 2, 3]), rnd.choice(["a", "b", "c"])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, n int, s string")
    order = [F.col("n").asc_nulls_last(), F.col("s").desc(), F.col("id")]
    got = {r.id: (r.position, r.total) for r in
           global_position(df, order, total="total", partitions=7).collect()}
    key = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, [-ord(c) for c in r[2]], r[0]))
    assert got == {r[0]: (i, 500) for i, r in enumerate(key, 1)}


def test_global_position_of_an_empty_result(spark):
    df = spark.createDataFrame([], "id long")
    assert global_position(df, [F.col("id")]).count() == 0


def test_pages_partition_the_result(spark):
    from drillyard.functions.ordering import paginate
    df = spark.createDataFrame([(i, i % 7) for i in range(95)], "id long, g int")
    order = [F.col("g"), F.col("id")]
    pages = [{r.id for r in paginate(df, order, p, 10).collect()} for p in range(1, 12)]
    assert [len(p) for p in pages] == [10] * 9 + [5, 0]
    assert set().union(*pages) == set(range(95))


def test_position_within_spreads_a_hot_key_and_numbers_it_whole(spark):
    from drillyard.functions.ordering import position_within
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 5}", i) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {(r.k, r.v): r.p for r in
           position_within(df, ["k"], [F.col("v").desc()], name="p", partitions=9).collect()}
    want = {}
    for key in {k for k, _ in rows}:
        vals = sorted((v for k, v in rows if k == key), reverse=True)
        want.update({(key, v): i for i, v in enumerate(vals, 1)})
    assert got == want


def test_positions_are_exact_beyond_the_range_sample(spark):
    # more rows than the range partitioner samples, so its cut points are random
    n = 30000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("v"), F.col("id"))
    got = global_position(df, [F.col("v"), F.col("id")], partitions=6)
    bad = got.where(F.col("position") != F.col("v") + 1).count()
    assert bad == 0 and got.count() == n


def test_value_before_crosses_ranges_of_a_large_key(spark):
    from drillyard.functions.ordering import value_before
    rnd = random.Random(5)
    rows = [(rnd.choice("aaaaab"), n, rnd.choice([None, None, None, n])) for n in range(400)]
    df = spark.createDataFrame(rows, "k string, n int, v int")
    last, expected = {}, set()
    for k, n, v in rows:
        expected.add((k, n, v, last.get(k)))
        last[k] = last.get(k) if v is None else v
    assert {tuple(r) for r in value_before(df, ["k"], [F.col("n").asc()], ["v"], partitions=9).collect()} == expected
