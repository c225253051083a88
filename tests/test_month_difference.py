"""Which groups account for a difference between two months, on rows made up for the test."""

from citewise.operators.reports import explain_month_difference

SCHEMA = "year_month_key int, wg2 string, type string, badge string"


def rows_of(spark, counts):
    rows = [(key, *group) for *group, now, base in counts for key, n in ((202512, now), (202412, base)) for _ in range(n)]
    return explain_month_difference(spark.createDataFrame(rows, SCHEMA), share=0.1)


def test_each_part_of_the_difference_counts_once(spark):
    # 100 tickets in the base month, so groups that add 10 or more are listed.
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rows_of(spark, [
        ("A", "M", "0001", 50, 20), ("A", "M", "0002", 6, 0), ("A", "M", "0003", 5, 0), ("A", "P", None, 0, 9),
        (None, "P", "0004", 74, 71),
    ]).collect()}
    assert found == {
        (3, "A", "M", "0001"): (50, 20, 30, 30),
        (2, "A", "M", None): (61, 20, 41, 11),
        (0, None, None, None): (135, 100, 35, -6),
    }


def test_months_without_tickets_give_one_row(spark):
    assert [tuple(r) for r in rows_of(spark, []).collect()] == [(0, None, None, None, 0, 0, 0, 0)]
