"""Monthly headcount per department from the hire and exit dates in employee workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.jobs.files import employee_workbook_load
from lakeline.session import fresh_schema
from lakeline.sinks.tables import write_table

# A date cell as the workbook reader gives it, and a date typed as text (month first).
DATE_CELL = r"^(\d{4}-\d{2}-\d{2}) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
TYPED_DATE = r"^(\d{2})/(\d{2})/(\d{4})\z"


def workbook_date(text: str) -> Column:
    """The date in a workbook text; NULL for other text and for impossible dates."""
    cell = F.col(text)
    iso = F.when(cell.rlike(DATE_CELL), F.substring(cell, 1, 10)).when(
        cell.rlike(TYPED_DATE), F.regexp_replace(cell, TYPED_DATE, "$3-$1-$2")
    )
    return F.when(~iso.startswith("0000"), iso).try_cast("date")


def dated_employees(employees: DataFrame) -> DataFrame:
    """Employees with ``hired`` and ``left`` dates, and ``problem``: why a row cannot be counted."""
    dated = employees.withColumn("hired", workbook_date("HireDate")).withColumn("left", workbook_date("ExitDate"))
    problem = (
        F.when(F.col("HireDate").isNull(), "no hire date")
        .when(F.col("hired").isNull(), "unreadable hire date")
        .when(F.col("ExitDate").isNotNull() & F.col("left").isNull(), "unreadable exit date")
        .when(F.col("left") < F.col("hired"), "exit before hire")
    )
    return dated.withColumn("problem", problem)


def headcount_by_month(dated: DataFrame) -> DataFrame:
    """Headcount, hires and exits per department and month, months without changes included.

    ``dated`` has ``Department``, ``hired`` and ``left`` (NULL while employed).  NULL is a
    department of its own.  Sums per department and month come first, so the running total only
    orders one row per month.
    """
    change = lambda day, hires, exits: F.struct(
        F.trunc(day, "month").alias("month"), F.lit(hires).alias("hires"), F.lit(exits).alias("exits")
    )
    changes = dated.select(
        F.col("Department").alias("department"), F.inline(F.array(change("hired", 1, 0), change("left", 0, 1)))
    ).where("month IS NOT NULL")
    first, last = changes.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    quiet = changes.select("department").distinct().select(
        "department", F.explode(months).alias("month"), F.lit(0).alias("hires"), F.lit(0).alias("exits")
    )
    monthly = changes.unionByName(quiet).groupBy("department", "month").agg(
        F.sum("hires").alias("hires"), F.sum("exits").alias("exits")
    )
    upto = Window.partitionBy("department").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    headcount = F.sum(F.col("hires") - F.col("exits")).over(upto)
    return monthly.select("department", "month", headcount.alias("headcount"), "hires", "exits")


def employee_headcount_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all employee workbooks, set rows without usable dates aside in table
    ``employees_not_counted``, and count the others by department and month."""
    dated = dated_employees(employee_workbook_load(spark, tables_dir))
    write_table(dated.where("problem IS NOT NULL"), f"{fresh_schema(spark, 'hr')}.employees_not_counted")
    return headcount_by_month(dated.where("problem IS NULL"))
