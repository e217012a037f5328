import random
import zlib

import numpy as np
import pytest
from shopwindow.llm import packing


@pytest.fixture(scope="module")
def definition():
    return packing.tokenizer_definition()


def test_ids_equal_those_of_the_tokenizer(definition):
    from tokenizers import Tokenizer

    usual = Tokenizer.from_str(definition)
    ours = packing.byte_level_encoding(definition)
    rng = random.Random(1)
    parts = ["a", "Bee", "é", " ", "  ", "\n", "\t", "'s", "12", "!", "　", "<|endoftext|>", "\0", "\r\n", "x y", "日本"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert ours.encode_to_numpy(text, allowed_special="all").tolist() == usual.encode(text, add_special_tokens=False).ids


def test_pieces_cover_documents_and_sequences_have_no_gaps(spark, definition):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["river", "stone", "ünder", "7"]) for _ in range(int(rng.paretovariate(0.6) * 20) % 9000)))
            for i in range(400)] + [(900, None), (901, ""), (902, "river"), (902, "river"), (None, "stone")]
    found = packing.packed_documents(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), definition).collect()
    encoding = packing.byte_level_encoding(definition)
    ids = {i: np.append(encoding.encode_to_numpy(t or ""), 2).astype("<u4") for i, t in rows}
    assert sum(r["length"] for r in found) == sum(len(ids[i]) for i, _ in rows)
    sequences = {}
    for r in found:
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(piece) == r["ids_crc32"] and len(piece) == r["length"]
        assert r["length"] == len(ids[r["doc_id"]]) if len(ids[r["doc_id"]]) <= 1024 else r["piece"] == 0 or r["length"] == 1024
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.packed_documents(empty, definition).count() == 0


def test_plan_covers_the_histogram_near_its_bound():
    counts = np.bincount(np.random.default_rng(1).integers(1, 129, 60_000), minlength=129)
    plan = packing.packing_plan(counts, 128)
    covered = np.zeros(129, int)
    for config, times in plan:
        assert sum(config) <= 128
        np.add.at(covered, list(config), times)
    assert (covered == counts).all()
    bound = max((counts * np.arange(129)).sum() / 128, counts[65:].sum())
    assert sum(times for _, times in plan) <= 1.01 * bound


def test_small_tables_leave_only_the_rounding_rest_to_best_fit(monkeypatch):
    counts = np.bincount(np.random.default_rng(2).integers(1, 33, 5000), minlength=33)
    rests, best_fit = [], packing.best_fit
    monkeypatch.setattr(packing, "best_fit", lambda left, capacity: rests.append(left.sum()) or best_fit(left, capacity))
    plan = packing.packing_plan(counts, 32)
    assert sum(len(config) * times for config, times in plan) == 5000
    assert rests[0] < 2500
