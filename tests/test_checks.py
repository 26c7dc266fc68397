import pytest

from bandledger.errors import SchemaError
from bandledger.jobs import reporting
from bandledger.operators import checks
from tests.building import frame
from tests.comparing import assert_rows_equal


@pytest.fixture
def rows(spark):
    return frame(spark, "k string, v int", [("a", 1), ("a", 2), ("b", 2), ("c", None)])


def test_row_rules_count_null_as_violation(rows):
    report_df = checks.run_rules(
        rows,
        checks.expect_rows("positive", "v > 0"),
        checks.expect_rows("positive_if_given", "v > 0", among="v IS NOT NULL"),
        checks.expect_rows("mostly_two", "v = 2", at_least=2),
        checks.expect_rows("weighted", "k = 'a'", weight="v"),
        checks.expect_single_value("constant", "v"),
        checks.expect_single_value("constant_in_b", "v", among="k = 'b'"),
        checks.expect_single_value("constant_in_nothing", "v", among="k = 'z'"),
    )
    assert_rows_equal(
        report_df,
        [
            ("positive", 4, 1, False),
            ("positive_if_given", 3, 0, True),
            ("mostly_two", 4, 2, True),
            ("weighted", 5, 2, False),
            ("constant", 4, 1, False),
            ("constant_in_b", 1, 0, True),
            ("constant_in_nothing", 0, 1, False),
        ],
    )


def test_empty_table_produces_report_row(rows):
    report_df = checks.run_rules(rows.limit(0), checks.expect_rows("positive", "v > 0"))
    assert_rows_equal(report_df, [("positive", 0, 0, True)])


def test_uniqueness_by_row_and_by_key(rows):
    assert_rows_equal(
        checks.check_unique("u", rows, ["k"], per_row=True), [("u", 4, 2, False)]
    )
    assert_rows_equal(
        checks.check_unique("u", rows, ["k"], per_row=False), [("u", 3, 1, False)]
    )
    assert_rows_equal(
        checks.check_unique("u", rows, ["k", "v"], per_row=True), [("u", 4, 0, True)]
    )


def test_check_present_treats_null_key_as_unmatched(rows):
    assert_rows_equal(checks.check_present("p", rows, rows, ["k"]), [("p", 4, 0, True)])
    assert_rows_equal(
        checks.check_present("p", rows, rows, ["v"]), [("p", 4, 1, False)]
    )


def test_check_members_flags_groups_missing_required_values(rows):
    assert_rows_equal(
        checks.check_members("m", rows, ["k"], "v", [1, 2]), [("m", 3, 2, False)]
    )


def test_schema_error_lists_missing_columns():
    with pytest.raises(SchemaError, match="prices lacks required columns: b, c"):
        checks.require_columns(["a"], ["c", "a", "b"], "prices")


def test_truncated_report_includes_omitted_value_count(rows, monkeypatch):
    assert reporting.format_distinct_values(rows, "k") == "'a', 'b', 'c'"
    monkeypatch.setattr(reporting, "NAMED_VALUES", 1)
    assert reporting.format_distinct_values(rows, "k") == "'a' and 2 more"
    assert reporting.value_counts(rows, "k") == {"a": 2, "2 other values": 2}
