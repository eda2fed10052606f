"""Small exact cases for the operators, brute-force checks, and plan checks."""

import itertools
import random

from pyspark.sql import functions as F

from countwise.operators import colocation, ordering, words


def _pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_keeps_empty_tokens(spark):
    lines = spark.createDataFrame([("a b",), ("a  B",), ("",), ("x\ty z",)], "value string")
    got = dict(_pairs(words.word_count(lines)))
    assert got == {"a": 2, "b": 1, "B": 1, "": 2, "x\ty z": 1}
    assert "" not in dict(_pairs(words.word_count(lines, keep_empty=False)))


def test_top_n_numeric_and_text(spark):
    lines = spark.createDataFrame([("1,x,9,p",), ("2,x,100,p",), ("3,x,100,q",), ("4,x,20,q",), ("5,x,999",),
                                   ("",), ("6,x, 7 ,r",), ("7,x,n/a,r",)], "value string")
    num = ordering.top_n(ordering.scored_records(lines), "score", 3)
    assert [tuple(r) for r in num.select("position", "score").orderBy("position").collect()] == [
        (1, 100), (2, 100), (3, 20)]
    text = ordering.top_n(ordering.scored_records(lines, numeric=False), "score", 3)
    assert [r.score for r in text.orderBy("position").collect()] == ["n/a", "9", "20"]


def test_numbered_sort_across_files(spark):
    lines = spark.createDataFrame([("f1", 1, "10"), ("f1", 2, ""), ("f1", 3, "-3"), ("f2", 4, " 7 "),
                                   ("f2", 5, "10"), ("f2", 6, "12a"), ("f2", 7, "+007"),
                                   ("f2", 8, "99999999999999999999")],
                                  "file_name string, line_id long, value string")
    parsed = ordering.parse_integer_lines(lines)
    assert parsed.where("reject_reason is not null").count() == 2
    acc = parsed.where("reject_reason is null").select("line_id", F.col("value_parsed").alias("value"))
    got = _pairs(ordering.numbered_sort(acc, tiebreak=["line_id"]))
    assert got == [(1, -3), (2, 7), (3, 7), (4, 10), (5, 10)]
    big = ordering.parse_integer_lines(lines, big=True).where("reject_reason is null")
    assert big.count() == 6


def test_numbering_spreads_a_dominant_value(spark):
    # one value holds half of all rows; ranges still split it, positions stay exact
    rows = [(i, 5 if i % 2 else i) for i in range(2000)]
    df = spark.createDataFrame(rows, "line_id long, value long")
    got = ordering.numbered_sort(df, tiebreak=["line_id"])
    values = [r.value for r in got.orderBy("position").collect()]
    assert values == sorted(v for _, v in rows)
    assert [r.position for r in got.orderBy("position").collect()] == list(range(1, 2001))
    sizes = got.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 2000 * 0.6
    assert "SinglePartition" not in got._jdf.queryExecution().executedPlan().toString()


def test_secondary_sort_descending(spark):
    lines = spark.createDataFrame([(1, "2 9"), (2, "10 1"), (3, "2 10"), (4, "1 5"), (5, "1  5"), (6, "x 1")],
                                  "line_id long, value string")
    got = ordering.secondary_sort(ordering.key_pair_lines(lines), tiebreak=["line_id"])
    assert [r.line for r in got.orderBy("position").collect()] == ["10 1", "2 10", "2 9", "1 5"]


TRACE = [("a", 0, "L"), ("a", 30, "L"), ("b", 60, "L"), ("c", 121, "L"), ("d", 5, "M"), ("d", 5, "M")]


def _trace_df(spark, rows=TRACE):
    return spark.createDataFrame(rows, "e string, t long, p string")


def test_colocation_small_case(spark):
    df = _trace_df(spark)
    assert _pairs(colocation.coincident_records(df, "p", "t")) == [("M", 5, 2)]
    w = colocation.collapse(df, "p", "e", "t")
    pairs = colocation.pairs_within_gap(w, "p", "e", "t", 60, weight="weight")
    assert pairs.count() == 4
    assert _pairs(colocation.pair_counts_within_gap(w, "p", "e", "t", 60, weight="weight")) == [
        ("L", "a", 2), ("L", "b", 2)]
    assert _pairs(colocation.headcount_within_gap(w, "p", "e", "t", 60, weight="weight")) == [("L", 2)]
    assert _pairs(colocation.pair_counts_any_time(df, "p", "e")) == [("L", "a", 4), ("L", "b", 3), ("L", "c", 3)]
    assert _pairs(colocation.headcount_any_time(df, "p", "e")) == [("L", 3)]


def test_colocation_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abcdef"), rng.randint(0, 400), rng.choice("PQ")) for _ in range(300)]
    rows += [("a", 100, "P")] * 5 + [("b", 160, "P"), ("c", 161, "P"), ("z", -30, "Q"), ("y", -91, "Q")]
    df = _trace_df(spark, rows)
    want_pairs = sorted((a[2], a[0], a[1], b[0], b[1]) for a, b in itertools.product(rows, rows)
                        if a[2] == b[2] and a[0] != b[0] and abs(a[1] - b[1]) <= 60)
    w = colocation.collapse(df, "p", "e", "t")
    got_pairs = _pairs(colocation.pairs_within_gap(w, "p", "e", "t", 60, weight="weight")
                       .select("p", "e_1", "t_1", "e_2", "t_2"))
    assert got_pairs == want_pairs
    counts = {}
    for p, e1, _, _, _ in want_pairs:
        counts[(p, e1)] = counts.get((p, e1), 0) + 1
    got_counts = {(r[0], r[1]): r[2] for r in
                  colocation.pair_counts_within_gap(w, "p", "e", "t", 60, weight="weight").collect()}
    assert got_counts == counts
    partners = {}
    for p, e1, _, e2, _ in want_pairs:
        partners.setdefault((p, e1), set()).add(e2)
    got_partners = {(r[0], r[1]): r[2] for r in colocation.partner_counts_within_gap(df, "p", "e", "t", 60).collect()}
    assert got_partners == {k: len(v) for k, v in partners.items()}
    heads = {}
    for p, e in counts:
        heads[p] = heads.get(p, 0) + 1
    assert dict(_pairs(colocation.headcount_within_gap(w, "p", "e", "t", 60, weight="weight"))) == heads


def test_colocation_plans_have_no_cartesian_product(spark):
    w = colocation.collapse(_trace_df(spark), "p", "e", "t")
    for df in [colocation.pairs_within_gap(w, "p", "e", "t", 60, weight="weight"),
               colocation.pair_counts_within_gap(w, "p", "e", "t", 60, weight="weight")]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_partners_of_a_busy_place_are_counted_in_parts_without_pairs(spark):
    # made-up visits: 60 devices of which any two can meet in each of 40 minutes, and a quiet place
    rows = [("busy", f"m{i % 60}", i * 7 % 2400) for i in range(3000)] + [("quiet", "m1", 0), ("quiet", "m2", 60), ("quiet", "m3", 121)]
    df = spark.createDataFrame(rows, "p string, e string, t long")
    met = {}
    for p, e, t in set(rows):
        met.setdefault((p, e), set()).update(o for q, o, u in set(rows) if q == p and o != e and abs(t - u) <= 60)
    want = {who: len(others) for who, others in met.items() if others}
    for part_records in (7, 500, 10_000):
        counts = colocation.partner_counts_within_gap(df, "p", "e", "t", 60, part_records=part_records)
        assert {(p, e): n for p, e, n in counts.collect()} == want
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "__other" not in plan and plan.count("Join") == 1, "visitors are joined with their place's size only"


def test_partners_do_not_depend_on_batches(spark):
    frame = spark.range(400).selectExpr("if(id % 3 = 0, double('NaN'), id % 3) AS p", "id % 50 AS e", "id * 13 % 977 AS t")
    counted = []
    for size in ("3", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            counted.append(sorted(map(str, colocation.partner_counts_within_gap(frame, "p", "e", "t", 60, part_records=40).collect())))
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert counted[0] == counted[1] and counted[0]
