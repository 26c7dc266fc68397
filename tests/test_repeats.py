from bandledger.operators import repeats
from tests.building import frame
from tests.comparing import assert_rows_equal


def test_duplicate_counts_are_exact_with_nulls_and_signed_zeros(spark):
    rows = [("a", float(i % 150), 0.0) for i in range(200)]
    rows += [("b", None, None)] * 40 + [("b", 0.0, 5.0), ("b", -0.0, 5.0)]
    # These rows are distinct but would collide under a hash that skips nulls.
    rows += [("c", 1.0, None), ("c", None, 1.0)]
    actual = repeats.count_duplicates(
        frame(spark, "k string, x double, y double", rows), ["k"]
    )
    assert_rows_equal(actual, [("a", 200, 50), ("b", 42, 40), ("c", 2, 0)])
