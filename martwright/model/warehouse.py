"""The star schema: twelve dimensions and seven fact tables.

Four dimensions are SCD Type 2, five are SCD Type 1, and three are calendar dimensions.
A Type 2 version is valid from ``valid_from`` (inclusive) to ``valid_till`` (exclusive).
"""

from martwright.model.spec import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONEY,
    RATE,
    TableSpec,
    foreign_key_to,
    required,
    text,
)

KEY = required(LONG)
CALENDAR_PART = required(INT)

AGE_BANDS = ("age0_20", "age21_30", "age31_40", "age41_50", "age51_60", "age61_70")

ADDRESS_FIELDS = {
    "address1": text(100),
    "address2": text(100),
    "city": text(50),
    "region": text(50),
    "postal_zone": text(20),
}
GEOGRAPHY_FIELDS = {
    "territory_name_en": text(100),
    "flag_image": text(255),
    "currency_name": text(50),
    "language": text(50),
    "country": text(50),
}

# Internal ETL columns: the extract date on which a version was created, and the flag that
# distinguishes the synthetic unknown member from a real member with the same code.
METADATA_COLUMNS = ("opened_on", "is_unknown")

# Source values used only by reports: an order line's employee and product (even if unmatched), and production cost.
REPORTING_COLUMNS = ("order_staff_code", "line_product_number", "production_cost")

_UNKNOWN_FLAG = {"is_unknown": required(BOOLEAN)}
_SCD2_FIELDS = {
    "valid_from": required(DATE),
    "valid_till": DATE,
    "opened_on": DATE,
    **_UNKNOWN_FLAG,
}

DIM_CUSTOMER_SITE = TableSpec(
    "dim_customer_site",
    {
        "customer_store_sk": KEY,
        "site_code": KEY,
        **ADDRESS_FIELDS,
        **GEOGRAPHY_FIELDS,
        "company_name": text(100),
        "customer_type_en": text(50),
        "segment_description": text(255),
        "segment_name": text(100),
        **{f"hq_{name}": field for name, field in ADDRESS_FIELDS.items()},
        "hq_phone": text(30),
        "hq_fax": text(30),
        "hq_language": text(50),
        "hq_currency_name": text(50),
        "hq_flag_image": text(255),
        "hq_territory_name_en": text(100),
        "hq_country": text(50),
        **dict.fromkeys(reversed(AGE_BANDS), LONG),
        "active_indicator": text(1),
        "pk_customer_store": LONG,
        "pk_retailer_site": LONG,
        **_SCD2_FIELDS,
    },
    key=("customer_store_sk",),
    business_key="site_code",
)

DIM_CUSTOMER_CONTACT = TableSpec(
    "dim_customer_contact",
    {
        "customer_contact_sk": KEY,
        "customer_contact_code": KEY,
        "customer_store_sk": KEY,
        "site_code": KEY,
        "site_from": DATE,
        "name": text(100),
        "job_position_en": text(100),
        "extension": text(20),
        "fax": text(30),
        "e_mail": text(100),
        "gender": text(15),
        **_SCD2_FIELDS,
    },
    key=("customer_contact_sk",),
    foreign_keys=(foreign_key_to("dim_customer_site", "customer_store_sk"),),
    business_key="customer_contact_code",
)

DIM_SALES_BRANCH = TableSpec(
    "dim_sales_branch",
    {
        "sales_branch_sk": KEY,
        "branch_code": KEY,
        **ADDRESS_FIELDS,
        **GEOGRAPHY_FIELDS,
        "pk_sales_branch": text(50),
        "pk_sales_office": text(50),
        **_SCD2_FIELDS,
    },
    key=("sales_branch_sk",),
    business_key="branch_code",
)

DIM_SALES_REPRESENTATIVE = TableSpec(
    "dim_sales_representative",
    {
        "sales_representative_sk": KEY,
        "staff_code": KEY,
        "first_name": text(50),
        "last_name": text(50),
        "position_en": text(100),
        "work_phone": text(30),
        "extension": text(20),
        "fax": text(30),
        "email": text(100),
        "date_hired": DATE,
        "sales_office_code": text(50),
        "manager_code": LONG,
        "pk_sales_office": text(50),
        "pk_sales_branch": text(50),
        "pk_sales_staff": LONG,
        "pk_sales_representative": LONG,
        **_SCD2_FIELDS,
    },
    key=("sales_representative_sk",),
    business_key="staff_code",
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    {
        "product_number": KEY,
        "introduction_date": DATE,
        "product_name": text(100),
        "product_type_en": text(100),
        "product_line_en": text(100),
        "product_image": text(50),
        "language": text(50),
        "description": text(500),
        "production_cost": DOUBLE,
        **_UNKNOWN_FLAG,
    },
    key=("product_number",),
)
DIM_ORDER_METHOD = TableSpec(
    "dim_order_method",
    {"order_method_code": KEY, "order_method_en": text(100), **_UNKNOWN_FLAG},
    key=("order_method_code",),
)
DIM_RETURN_REASON = TableSpec(
    "dim_return_reason",
    {"return_reason_code": KEY, "return_description_en": text(255), **_UNKNOWN_FLAG},
    key=("return_reason_code",),
)
DIM_SATISFACTION_TYPE = TableSpec(
    "dim_satisfaction_type",
    {"satisfaction_type_code": KEY, "satisfaction_type_description": text(255)},
    key=("satisfaction_type_code",),
)
DIM_COURSE = TableSpec(
    "dim_course",
    {"course_code": required(text(20)), "course_description": text(255)},
    key=("course_code",),
)

DIM_YEAR = TableSpec("dim_year", {"year": CALENDAR_PART}, key=("year",))
DIM_MONTH_YEAR = TableSpec(
    "dim_month_year",
    {"quarter": CALENDAR_PART, "month": CALENDAR_PART, "year": CALENDAR_PART},
    key=("month", "year"),
    foreign_keys=(foreign_key_to("dim_year", "year"),),
)
DIM_DATE = TableSpec(
    "dim_date",
    {
        "full_date": required(DATE),
        "day": CALENDAR_PART,
        "month": CALENDAR_PART,
        "quarter": CALENDAR_PART,
        "year": CALENDAR_PART,
    },
    key=("day", "month", "year"),
    foreign_keys=(
        foreign_key_to("dim_month_year", "month", "year"),
        foreign_key_to("dim_year", "year"),
    ),
)

# Fields shared by the order line and return fact tables.
_ORDER_VERSION_FIELDS = {
    "customer_store_sk": KEY,
    "customer_contact_sk": KEY,
    "sales_representative_sk": KEY,
    "sales_branch_sk": KEY,
    "site_from": DATE,
    "contact_from": DATE,
    "staff_from": DATE,
    "branch_from": DATE,
}
_LINE_MEASURES = {
    "quantity": LONG,
    "unit_cost": MONEY,
    "unit_price": MONEY,
    "unit_sale_price": MONEY,
    "margin": MONEY,
    "discount": RATE,
    "turnover": MONEY,
    "profit": MONEY,
}
_PRODUCT_FK = foreign_key_to("dim_product", "product_number")
_EMPLOYEE_FK = foreign_key_to("dim_sales_representative", "sales_representative_sk")
_ORDER_DIMENSION_FKS = (
    _PRODUCT_FK,
    foreign_key_to("dim_customer_site", "customer_store_sk"),
    foreign_key_to("dim_customer_contact", "customer_contact_sk"),
    _EMPLOYEE_FK,
    foreign_key_to("dim_sales_branch", "sales_branch_sk"),
    foreign_key_to("dim_order_method", "order_method_code"),
)
_EMPLOYEE_VERSION_FIELDS = {
    "sales_representative_sk": KEY,
    "staff_from": required(DATE),
}

FACT_ORDER_DETAILS = TableSpec(
    "fact_order_details",
    {
        "order_code": KEY,
        "order_number": LONG,
        "product_number": KEY,
        "retailer_name": text(100),
        **_ORDER_VERSION_FIELDS,
        "order_date": DATE,
        "order_day": INT,
        "order_month": INT,
        "order_year": INT,
        "order_method_code": KEY,
        **_LINE_MEASURES,
        "order_staff_code": LONG,
        "line_product_number": LONG,
    },
    key=("order_code",),
    foreign_keys=(
        *_ORDER_DIMENSION_FKS,
        foreign_key_to(
            "dim_date", order_day="day", order_month="month", order_year="year"
        ),
    ),
    partition_by="order_year",
)

FACT_RETURNED_ITEM = TableSpec(
    "fact_returned_item",
    {
        "return_code": KEY,
        "order_code": LONG,
        "return_date": DATE,
        "return_day": INT,
        "return_month": INT,
        "return_year": INT,
        "return_reason_code": KEY,
        "return_quantity": LONG,
        "product_number": KEY,
        "product_image": text(255),
        "order_method_code": KEY,
        **_ORDER_VERSION_FIELDS,
        **_LINE_MEASURES,
    },
    key=("return_code",),
    foreign_keys=(
        foreign_key_to("dim_return_reason", "return_reason_code"),
        *_ORDER_DIMENSION_FKS,
        foreign_key_to(
            "dim_date", return_day="day", return_month="month", return_year="year"
        ),
    ),
    partition_by="return_year",
)

FACT_PRODUCT_FORECAST = TableSpec(
    "fact_product_forecast",
    {
        "product_number": KEY,
        "year": CALENDAR_PART,
        "month": CALENDAR_PART,
        "expected_volume": MONEY,
    },
    key=("product_number", "year", "month"),
    foreign_keys=(_PRODUCT_FK, foreign_key_to("dim_month_year", "month", "year")),
    partition_by="year",
)

FACT_INVENTORY_LEVELS = TableSpec(
    "fact_inventory_levels",
    {
        "inventory_year": CALENDAR_PART,
        "inventory_month": CALENDAR_PART,
        "product_number": KEY,
        "inventory_count": LONG,
    },
    key=("inventory_year", "inventory_month", "product_number"),
    foreign_keys=(
        _PRODUCT_FK,
        foreign_key_to(
            "dim_month_year", inventory_month="month", inventory_year="year"
        ),
    ),
    partition_by="inventory_year",
)

# The key includes employee and retailer because several of each can have targets for the same product and month.
FACT_SALES_TARGET = TableSpec(
    "fact_sales_target",
    {
        "sales_staff_code": KEY,
        "sales_year": CALENDAR_PART,
        "sales_period": CALENDAR_PART,
        "product_number": KEY,
        "retailer_code": text(50),
        "retailer_name": text(100),
        "sales_target": MONEY,
        **_EMPLOYEE_VERSION_FIELDS,
    },
    key=(
        "sales_staff_code",
        "sales_year",
        "sales_period",
        "product_number",
        "retailer_code",
    ),
    foreign_keys=(
        _PRODUCT_FK,
        _EMPLOYEE_FK,
        foreign_key_to("dim_month_year", sales_period="month", sales_year="year"),
    ),
    partition_by="sales_year",
)

FACT_SATISFACTION = TableSpec(
    "fact_satisfaction",
    {
        "year": CALENDAR_PART,
        "sales_representative_code": KEY,
        "satisfaction_type_code": KEY,
        **_EMPLOYEE_VERSION_FIELDS,
    },
    key=("year", "sales_representative_sk", "satisfaction_type_code"),
    foreign_keys=(
        _EMPLOYEE_FK,
        foreign_key_to("dim_satisfaction_type", "satisfaction_type_code"),
        foreign_key_to("dim_year", "year"),
    ),
)

FACT_TRAINING = TableSpec(
    "fact_training",
    {
        "year": CALENDAR_PART,
        "sales_representative_code": KEY,
        "course_code": required(text(20)),
        **_EMPLOYEE_VERSION_FIELDS,
    },
    key=("year", "sales_representative_sk", "course_code"),
    foreign_keys=(
        _EMPLOYEE_FK,
        foreign_key_to("dim_course", "course_code"),
        foreign_key_to("dim_year", "year"),
    ),
)

VERSIONED_DIMENSIONS = (
    DIM_CUSTOMER_SITE,
    DIM_CUSTOMER_CONTACT,
    DIM_SALES_BRANCH,
    DIM_SALES_REPRESENTATIVE,
)
LABEL_DIMENSIONS = (
    DIM_ORDER_METHOD,
    DIM_RETURN_REASON,
    DIM_SATISFACTION_TYPE,
    DIM_COURSE,
)
CURRENT_DIMENSIONS = (DIM_PRODUCT, *LABEL_DIMENSIONS)
CALENDAR_DIMENSIONS = (DIM_YEAR, DIM_MONTH_YEAR, DIM_DATE)
PERIODIC_FACTS = (
    FACT_PRODUCT_FORECAST,
    FACT_INVENTORY_LEVELS,
    FACT_SALES_TARGET,
    FACT_SATISFACTION,
    FACT_TRAINING,
)
FACTS = (FACT_ORDER_DETAILS, FACT_RETURNED_ITEM, *PERIODIC_FACTS)

# In dependency order: each table follows the tables it references.
WAREHOUSE_TABLES = {
    spec.name: spec
    for spec in (
        *VERSIONED_DIMENSIONS,
        *CURRENT_DIMENSIONS,
        *CALENDAR_DIMENSIONS,
        *FACTS,
    )
}


def has_unknown_member(spec: TableSpec) -> bool:
    """Return whether the table is a dimension with an unknown member for unmatched fact rows."""
    return "is_unknown" in spec.fields
