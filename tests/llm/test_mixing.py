import random
from collections import defaultdict

from shopwindow.llm.mixing import mix_sources, routed_words, source_targets

SCHEMA = "doc_id bigint, sources array<string>, size bigint"


def test_targets_stop_at_three_times_the_size():
    assert source_targets({"b": 90, "a": 10, None: 60}, 160) == {"a": 30.0, "b": 130 * 2 / 3, None: 130 / 3}
    assert source_targets({}, 0) == {}
    assert source_targets({"a": 0, "b": 5}, 5) == {"a": 0.0, "b": 5.0}


def test_overlapping_sources_fill_quotas_with_few_repeats():
    flow = routed_words({("a",): 10, ("a", "b"): 10, ("b",): 1}, {"a": 10.0, "b": 11.0})
    assert flow == {("a",): {"a": 10}, ("a", "b"): {"a": 0, "b": 10}, ("b",): {"b": 1}}
    assert sum(routed_words({("a",): 10}, {"a": 25.0})[("a",)].values()) == 25


def test_words_taken_come_near_targets(spark):
    random.seed(2)
    rows = [(i, [random.choice(["x", "y", "z", None])], random.choice([0, 1, 40, random.randint(1, 900)]))
            for i in range(2000)]
    rows += [(5000 + i, ["x"], 40) for i in range(900)] + [rows[7]] * 3 + [(9, None, 4), (10, [], 4)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(table.repartition(5)).collect()
    assert sorted(found, key=str) == sorted(mix_sources(table.repartition(2)).collect(), key=str)
    assert len(found) == len(rows)
    taken, target = defaultdict(int), {}
    for r in found:
        assert r["taken"] in [n * r["size"] for n in range(4)]
        if r["sources"]:
            taken[r["sources"][0]] += r["taken"]
            target[r["sources"][0]] = r["targets"][0]
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
