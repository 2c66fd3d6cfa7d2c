import datetime as dt

import pytest

from lakeline.jobs import customers, sales_reports, workforce
from lakeline.jobs.workforce import dated_employees, headcount_by_month
from tests.sql_check import assert_same

DAY = dt.date


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (customers.customer_golden_record, customers.CUSTOMER_GOLDEN_SQL),
        (sales_reports.sales_category_monthly, sales_reports.SALES_CATEGORY_MONTHLY_SQL),
        (sales_reports.sales_version_as_of, sales_reports.SALES_VERSION_AS_OF_SQL),
        (sales_reports.items_bought_together, sales_reports.ITEMS_BOUGHT_TOGETHER_SQL),
        (sales_reports.item_revenue_classes, sales_reports.ITEM_REVENUE_CLASSES_SQL),
    ],
)
def test_report_matches_sql(spark, data_root, folder, job, sql):
    if (data_root / folder).exists():
        assert_same(job(spark, str(data_root / folder)), sql, str(data_root / folder))


def test_headcount_of_few_people(spark):
    # Made up for the test.
    people = [
        ("a", "2024-01-31 00:00:00", None),
        ("a", "01/02/2024", "2024-03-01 10:00:00"),
        (None, "2024-02-29 00:00:00", "02/29/2024"),
        ("a", None, None),
        ("a", "2023-02-29 00:00:00", None),
        ("a", "2024-01-01", None),
        ("a", "2024-02-02 00:00:00", "soon"),
        ("a", "2024-02-02 00:00:00", "02/01/2024"),
    ]
    dated = dated_employees(spark.createDataFrame(people, "Department STRING, HireDate STRING, ExitDate STRING"))
    assert [r.problem for r in dated.collect()] == [
        None, None, None, "no hire date", "unreadable hire date", "unreadable hire date", "unreadable exit date",
        "exit before hire",
    ]
    got = {tuple(r) for r in headcount_by_month(dated.where("problem IS NULL")).collect()}
    assert got == {
        ("a", DAY(2024, 1, 1), 2, 2, 0),
        ("a", DAY(2024, 2, 1), 2, 0, 0),
        ("a", DAY(2024, 3, 1), 1, 0, 1),
        (None, DAY(2024, 1, 1), 0, 0, 0),
        (None, DAY(2024, 2, 1), 0, 1, 1),
        (None, DAY(2024, 3, 1), 0, 0, 0),
    }
    assert headcount_by_month(dated.where("false")).count() == 0


def test_headcount_follows_hires_and_exits(spark, sf_small):
    rows = workforce.employee_headcount_monthly(spark, sf_small).orderBy("department", "month").collect()
    before = {}
    for r in rows:
        assert r.headcount == before.get(r.department, 0) + r.hires - r.exits >= 0
        before[r.department] = r.headcount
