"""Employee office assignments over time, derived from the employee and branch histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model.warehouse import DIM_SALES_BRANCH, DIM_SALES_REPRESENTATIVE
from martwright.operators.history import build_history
from martwright.operators.joins import prepare_for_skew_join
from martwright.reports.star import StarSource, open_star
from martwright.session import map_in_parallel

_LOCATION_COLUMNS = ("city", "country", "territory_name_en")


def employee_office_timeline(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each employee's validity periods, split at every new version of the employee or their office.

    Periods are start-inclusive and end-exclusive, and cover every day from 1900 onward for each employee.
    ``link_state`` is 'no_code' if the employee has no office code, 'unknown_office' while that office is missing
    from the staff system, and 'linked' otherwise.
    """
    star = open_star(spark, source)
    employees, branches = map_in_parallel(
        spark, star.dimension, (DIM_SALES_REPRESENTATIVE, DIM_SALES_BRANCH)
    )

    # greatest() and least() ignore nulls, which here mean an open-ended period or no matching office.
    start = F.greatest("valid_from", "office_from")
    end = F.least("valid_till", "office_till")
    overlaps = (F.col("sales_office_code") == F.col("office_code")) & (
        end.isNull() | (start < end)
    )
    link_state = F.when(F.isnull("sales_office_code"), "no_code").when(
        F.isnull("branch_from"), "unknown_office"
    )
    return employees.join(
        prepare_for_skew_join(_build_office_periods(branches)), overlaps, "left"
    ).select(
        "staff_code",
        start.alias("period_from"),
        end.alias("period_till"),
        F.col("valid_from").alias("staff_from"),
        "sales_office_code",
        "position_en",
        "branch_from",
        *_LOCATION_COLUMNS,
        link_state.otherwise("linked").alias("link_state"),
    )


def _build_office_periods(branches: DataFrame) -> DataFrame:
    """Convert branch versions to periods, merging consecutive non-office versions into one with null attributes."""
    office_cols = {
        "branch_from": "valid_from",
        **{name: name for name in _LOCATION_COLUMNS},
    }
    changes = branches.select(
        F.col("branch_code").cast("string").alias("office_code"),
        F.col("valid_from").alias("extract_date"),
        *(
            F.when(F.isnotnull("pk_sales_office"), F.col(column)).alias(name)
            for name, column in office_cols.items()
        ),
    )
    periods = build_history(changes, ["office_code"])
    return periods.selectExpr(
        "office_code",
        "valid_from AS office_from",
        "valid_till AS office_till",
        *office_cols,
    )
