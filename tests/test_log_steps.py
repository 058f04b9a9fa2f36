"""Steps over the whole update log: results on repeated deliveries, and plans that stay cheap for long logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from metricfold.functions.columns import wrapped_sum
from metricfold.operators import updates as U
from metricfold.operators.replay import replay_batches, replay_folded

SCHEMA = "seq long, pos int, id string, mtype string, delta long, value double, hash string"
ROWS = [
    (1, 0, "b", "gauge", None, 1.0, None), (1, 1, " a ", "counter", 2, None, None), (1, 2, "b", "Counter", 3, None, None),
    (1, 2, "b", "Counter", 3, None, None), (2, 1, "a", "counter", 4, None, None), (2, 0, "", "gauge", None, 1.0, None),
    (3, 0, "a", "counter", 5, None, "h"), (3, 0, "a", "counter", 5, None, "h"), (3, 1, "A", "gauge", None, 6.0, None),
    (4, 0, "a", "counter", 5, None, "h"), (4, 1, "A", "gauge", None, 6.0, None),
]


def plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_distinct_ids_take_one_aggregate(spark, capsys):
    got = U.distinct_ids(spark.createDataFrame(ROWS, SCHEMA))
    assert "SortAggregate" not in plan(got, capsys)
    assert dict(got.collect()) == {1: ["b", "a"], 2: ["a"], 3: ["a", "A"], 4: ["a", "A"]}


def test_type_conflicts_take_one_aggregate(spark, capsys):
    got = U.type_conflicts(spark.createDataFrame(ROWS, SCHEMA))
    assert "SortAggregate" not in plan(got, capsys)
    assert [tuple(r) for r in got.collect()] == [(1, "b")]


def test_cleaning_a_log_takes_no_aggregate(spark, capsys):
    got = U.clean_log(spark.createDataFrame([*ROWS, (5, None, "a", "gauge", None, 1.0, None)] * 2, SCHEMA))
    assert "Aggregate" not in plan(got, capsys)
    assert got.count() == len(set(ROWS)) + 1


def test_sums_wrap_at_64_bits(spark):
    top = 2**63 - 1
    for numbers in ([top, top, 5, -7], [-top - 1, -top - 1, -3], [top, 1], [-1, None], [None], [1 << 22, 1 << 44, -(1 << 45)]):
        known = [n for n in numbers if n is not None]
        expected = (sum(known) + 2**63) % 2**64 - 2**63 if known else None
        table = spark.createDataFrame([(n,) for n in numbers], "n long")
        assert table.agg(wrapped_sum("n")).first()[0] == expected


def test_replays_share_a_folded_log(spark):
    log = spark.createDataFrame(ROWS, SCHEMA)
    state = spark.createDataFrame([("a", "counter", 1, None, None)], "id string, mtype string, delta long, value double, hash string")
    folded = U.fold_and_judge(U.clean_log(log)).persist()
    for some in (F.lit(True), F.col("seq") != 4):
        shared, own = replay_folded(state, folded.where(some)), replay_batches(state, U.clean_log(log.where(some)))
        assert sorted(map(str, shared.state.collect())) == sorted(map(str, own.state.collect()))
        assert sorted(shared.outcomes.collect()) == sorted(own.outcomes.collect())
    folded.unpersist()
