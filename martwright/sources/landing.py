"""Read a landing folder: twelve Parquet tables into which the 31 source tables are delivered.

Seven hold one source table each. The other five are pools of similar tables with ``source_table`` as the
discriminator: ``code_list`` holds the small lookups, ``staff_record`` training and satisfaction,
``feed_line`` the raw lines of the CSV files, and ``premises`` and ``person`` dated full extracts.
"""

import copy
import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model.spec import TableSpec
from martwright.model.staging import FEEDS, STAGING_TABLES, Feed
from martwright.session import once_per_key
from martwright.sources.base import SourceTables
from martwright.sources.feeds import validate_files, parse_feed

SITE_TABLES = ("retailer_site", "customer_store")
BRANCH_TABLES = ("sales_branch", "sales_office")
EMPLOYEE_TABLES = ("sales_staff", "sales_representative")
DATED_POOLS = ("premises", "person")

POOL_SCHEMAS = {
    "code_list": "code bigint, source_table string, code_name string, parent_code bigint, language string,"
    " description string, currency_name string, flag_image string, upper_age bigint, lower_age bigint",
    "premises": "premises_code bigint, source_table string, extract_date date, customer_code bigint,"
    " address1 string, address2 string, city string, region string, postal_zone string,"
    " country_code bigint, active_indicator bigint",
    "person": "person_code bigint, source_table string, extract_date date, first_name string,"
    " last_name string, position_en string, work_phone string, extension string, fax string, email string,"
    " date_hired string, premises_code bigint, manager_code bigint, gender string",
    "staff_record": "sales_representative_code bigint, source_table string, record_year bigint,"
    " course_code bigint, satisfaction_type_code bigint",
    "feed_line": "file_name string, source_table string, line_no bigint, line_bytes binary",
}

# Landing tables that hold a single source table, mapped to that table's name.
UNPOOLED_TABLES = {
    "order_header": "order_header",
    "order_details": "order_details",
    "returned_item": "returned_item",
    "product": "product",
    "customer_company": "customer",
    "customer_headquarters": "customer_headquarters",
    "sales_demographic": "sales_demographic",
}

_LABEL_COLUMNS = ("code", "code_name")
_ADDRESS_COLUMNS = (
    "address1",
    "address2",
    "city",
    "region",
    "postal_zone",
    "country_code",
)
_SITE_COLUMNS = (
    "premises_code",
    "customer_code",
    *_ADDRESS_COLUMNS,
    "active_indicator",
)
_NAME_COLUMNS = ("first_name", "last_name", "position_en")
_EMPLOYEE_COLUMNS = (
    "person_code",
    *_NAME_COLUMNS,
    "work_phone",
    "extension",
    "fax",
    "email",
    "date_hired",
    "premises_code",
)
_CONTACT_COLUMNS = (
    "person_code",
    "premises_code",
    *_NAME_COLUMNS,
    "extension",
    "fax",
    "email",
    "gender",
)

# Maps each source table to its landing table and its landing column names, in source order.
LAYOUT: dict[str, tuple[str, Sequence[str]]] = {
    **{
        name: (landing_table, STAGING_TABLES[name].columns)
        for landing_table, name in UNPOOLED_TABLES.items()
    },
    "order_method": ("code_list", _LABEL_COLUMNS),
    "return_reason": ("code_list", _LABEL_COLUMNS),
    "product_line": ("code_list", _LABEL_COLUMNS),
    "sales_territory": ("code_list", _LABEL_COLUMNS),
    "customer_type": ("code_list", _LABEL_COLUMNS),
    "course": ("code_list", _LABEL_COLUMNS),
    "satisfaction_type": ("code_list", _LABEL_COLUMNS),
    "product_type": ("code_list", ("code", "parent_code", "code_name")),
    "country": ("code_list", (*_LABEL_COLUMNS, "language", "currency_name")),
    "crm_country": ("code_list", (*_LABEL_COLUMNS, "flag_image", "parent_code")),
    "customer_segment": ("code_list", ("code", "language", "code_name", "description")),
    "age_group": ("code_list", ("code", "upper_age", "lower_age")),
    **dict.fromkeys(SITE_TABLES, ("premises", _SITE_COLUMNS)),
    **dict.fromkeys(BRANCH_TABLES, ("premises", ("premises_code", *_ADDRESS_COLUMNS))),
    "sales_staff": ("person", _EMPLOYEE_COLUMNS),
    "sales_representative": ("person", (*_EMPLOYEE_COLUMNS, "manager_code")),
    "customer_contact": ("person", _CONTACT_COLUMNS),
    "training": (
        "staff_record",
        ("record_year", "sales_representative_code", "course_code"),
    ),
    "satisfaction": (
        "staff_record",
        ("record_year", "sales_representative_code", "satisfaction_type_code"),
    ),
    **dict.fromkeys(FEEDS, ("feed_line", ("file_name", "line_no", "line_bytes"))),
}

UNDATED_TABLES = tuple(
    name
    for name, (landing_table, _) in LAYOUT.items()
    if landing_table not in DATED_POOLS
)


def get_pool_tables(pool: str) -> list[str]:
    """Return the names of the source tables stored in a landing table."""
    return [
        name for name, (landing_table, _) in LAYOUT.items() if landing_table == pool
    ]


class Landing(SourceTables):
    """Source tables read from ``folder``. Also implements the ``Database`` and ``FeedFiles`` protocols."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._delivered = F.lit(True)
        self._scans = once_per_key(self._scan)
        self._dates = once_per_key(self._find_dates)
        self._loadable_rows = once_per_key(self._find_loadable_rows)

    def before(self, cutoff_date: datetime.date | None) -> "Landing":
        """Return a view limited to extracts before ``cutoff_date``, or this instance if it is None."""
        return self.only(F.col("extract_date") < cutoff_date) if cutoff_date else self

    def only(self, condition: Column) -> "Landing":
        """Return a view limited to extracts that match a condition on ``source_table`` and ``extract_date``."""
        filtered = copy.copy(self)
        filtered._delivered = self._delivered & condition
        filtered._dates = once_per_key(filtered._find_dates)
        return filtered

    def landed(self, name: str, *source_tables: str) -> DataFrame:
        """Read a landing table as delivered, filtering a pool to ``source_tables`` if any are given."""
        df = self._scans(name)
        if name in DATED_POOLS:
            df = df.filter(self._delivered)
        if name in POOL_SCHEMAS and source_tables:
            df = df.filter(f"source_table IN ({', '.join(map(repr, source_tables))})")
        return df

    def latest(self, pool: str, *source_tables: str) -> DataFrame:
        """Like ``landed``, but keep only the latest extract of each source table."""
        latest_dates = (
            (table, dates[-1]) for table, dates in self._dates(pool).items()
        )
        predicates = (
            f"(source_table = '{table}' AND extract_date = DATE '{day}')"
            for table, day in latest_dates
        )
        return self.landed(pool, *source_tables).filter(
            " OR ".join(predicates) or "false"
        )

    def dates_of(self, name: str) -> list[datetime.date]:
        """Return a dated table's extract dates, oldest first."""
        return self._dates(LAYOUT[name][0]).get(name, [])

    def extract_dates(self) -> list[datetime.date]:
        """Return the distinct extract dates across all dated tables, oldest first."""
        premises_dates, person_dates = (
            self.landed(pool).select("extract_date") for pool in DATED_POOLS
        )
        return sorted(
            day for (day,) in premises_dates.union(person_dates).distinct().collect()
        )

    def table(self, name: str) -> DataFrame:
        """Return a table in the staging schema: its latest extract, or the rows of its valid feed files."""
        if name in FEEDS:
            return self._loadable_rows(name)
        return self.read_table(STAGING_TABLES[name]).toDF(*STAGING_TABLES[name].columns)

    def extracts(self, name: str) -> DataFrame:
        """Return every delivered extract of a dated table, including duplicate rows."""
        pool, columns = LAYOUT[name]
        df = self.landed(pool, name).selectExpr(*columns, "extract_date")
        return df.toDF(*STAGING_TABLES[name].columns, "extract_date")

    def read_table(self, spec: TableSpec) -> DataFrame:
        """Read a database table's current rows with their landing column names."""
        landing_table, columns = LAYOUT[spec.name]
        read = self.latest if landing_table in DATED_POOLS else self.landed
        return read(landing_table, spec.name).selectExpr(*columns)

    def read_lines(self, feed: Feed) -> DataFrame:
        """Read the raw lines of all files of a feed."""
        pool, columns = LAYOUT[feed.name]
        return self.landed(pool, feed.name).selectExpr(*columns)

    def _scan(self, name: str) -> DataFrame:
        """Read a landing table. Memoized so that its files are listed once and every job sees the same ones."""
        schema = POOL_SCHEMAS.get(name) or STAGING_TABLES[UNPOOLED_TABLES[name]].schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _find_dates(self, pool: str) -> dict[str, list[datetime.date]]:
        """Collect the extract dates once, so that later scans can push them down as literals.

        The result is small: at most one date per day and table.
        """
        df = self.landed(pool, *get_pool_tables(pool))
        return dict(
            df.groupBy("source_table")
            .agg(F.sort_array(F.collect_set("extract_date")))
            .collect()
        )

    def _find_loadable_rows(self, name: str) -> DataFrame:
        return validate_files(
            parse_feed(FEEDS[name], self.read_lines(FEEDS[name]))
        ).rows


def open_source(spark: SparkSession, source: str | SourceTables) -> SourceTables:
    """Open a path as a landing folder, or return a ``SourceTables`` instance unchanged."""
    return source if isinstance(source, SourceTables) else Landing(spark, str(source))
