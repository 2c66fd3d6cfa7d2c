import random

import pytest

from lakeline.operators.near_records import duplicate_groups
from tests.plain_groups import near, plain_groups


def _found(spark, rows, crowded):
    records = spark.createDataFrame(rows, "id string, name string, address string")
    return sorted(tuple(r) for r in duplicate_groups(records, "id", ["name", "address"], crowded).collect())


def test_one_edit_apart():
    assert near("anna", "anna") and near("anna", "ana") and near("anna", "annas") and near("a", "é")
    assert not near("anna", "an") and not near("anna", "naan")


# Crowded keys are found another way, which must not change the result.
@pytest.mark.parametrize("crowded", [0, 3, 200])
def test_groups_equal_those_of_all_pairs(spark, crowded):
    # Made-up names and addresses of few letters, so that many are close to each other.
    draw = random.Random(5)
    word = lambda longest: "".join(draw.choice("abé ") for _ in range(draw.randint(0, longest)))
    rows = [(f"r{i:03}", word(6), word(4)) for i in range(250)]
    rows += [("x1", None, "ab"), ("x2", None, "ab"), ("x3", " \t", "ab"), ("y1", "Long  Name", "a\nb c"), ("y2", "long name", " A b C ")]
    assert _found(spark, rows, crowded) == plain_groups(rows)


def test_many_copies_and_no_records(spark):
    rows = [(f"c{i:04}", "Same Name", "Same Street") for i in range(3000)] + [("d", "Sme Name", "Same Street1"), ("e", "other", "place")]
    found = _found(spark, rows, 200)
    assert len(found) == 3001 and {r[1:] for r in found} == {("c0000", 3001)}
    assert _found(spark, [], 200) == []
