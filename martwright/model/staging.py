"""The 31 staging tables, grouped by source system.

Staging mirrors the source schemas: dates remain strings and monetary amounts remain floating point.
Column order matters, because database tables are copied by position.
"""

from dataclasses import dataclass

from martwright.model.spec import DOUBLE, LONG, TEXT, Field, TableSpec, foreign_key_to

ACTIVE_FLAG = Field("bigint", required=True, domain=(0, 1))

_ADDRESS_FIELDS = {
    "address1": TEXT,
    "address2": TEXT,
    "city": TEXT,
    "region": TEXT,
    "postal_zone": TEXT,
}
_EMPLOYEE_FIELDS = {
    "first_name": TEXT,
    "last_name": TEXT,
    "position_en": TEXT,
    "work_phone": TEXT,
    "extension": TEXT,
    "fax": TEXT,
    "email": TEXT,
    "date_hired": TEXT,
}


def _code_list(name: str, code_column: str, label_column: str) -> TableSpec:
    return TableSpec(name, {code_column: LONG, label_column: TEXT}, key=(code_column,))


SALES_TABLES = (
    _code_list("order_method", "order_method_code", "order_method_en"),
    _code_list("return_reason", "return_reason_code", "return_description_en"),
    _code_list("product_line", "product_line_code", "product_line_en"),
    TableSpec(
        "country",
        {
            "country_code": LONG,
            "country": TEXT,
            "language": TEXT,
            "currency_name": TEXT,
        },
        key=("country_code",),
    ),
    TableSpec(
        "product_type",
        {"product_type_code": LONG, "product_line_code": LONG, "product_type_en": TEXT},
        key=("product_type_code",),
        foreign_keys=(foreign_key_to("product_line", "product_line_code"),),
    ),
    TableSpec(
        "sales_branch",
        {"sales_branch_code": LONG, **_ADDRESS_FIELDS, "country_code": LONG},
        key=("sales_branch_code",),
        foreign_keys=(foreign_key_to("country", "country_code"),),
    ),
    TableSpec(
        "product",
        {
            "product_number": LONG,
            "introduction_date": TEXT,
            "product_type_code": LONG,
            "production_cost": DOUBLE,
            "margin": DOUBLE,
            "product_image": TEXT,
            "language": TEXT,
            "product_name": TEXT,
            "description": TEXT,
        },
        key=("product_number",),
        foreign_keys=(foreign_key_to("product_type", "product_type_code"),),
    ),
    TableSpec(
        "retailer_site",
        {
            "retailer_site_code": LONG,
            "retailer_code": LONG,
            **_ADDRESS_FIELDS,
            "country_code": LONG,
            "active_indicator": ACTIVE_FLAG,
        },
        key=("retailer_site_code",),
        foreign_keys=(foreign_key_to("country", "country_code"),),
    ),
    TableSpec(
        "sales_staff",
        {"sales_staff_code": LONG, **_EMPLOYEE_FIELDS, "sales_branch_code": LONG},
        key=("sales_staff_code",),
        foreign_keys=(foreign_key_to("sales_branch", "sales_branch_code"),),
    ),
    TableSpec(
        "order_header",
        {
            "order_number": LONG,
            "retailer_name": TEXT,
            "retailer_site_code": LONG,
            "retailer_contact_code": LONG,
            "sales_staff_code": LONG,
            "sales_branch_code": LONG,
            "order_date": TEXT,
            "order_method_code": LONG,
        },
        key=("order_number",),
        foreign_keys=(
            foreign_key_to("retailer_site", "retailer_site_code"),
            foreign_key_to("sales_staff", "sales_staff_code"),
            foreign_key_to("sales_branch", "sales_branch_code"),
            foreign_key_to("order_method", "order_method_code"),
        ),
    ),
    TableSpec(
        "order_details",
        {
            "order_detail_code": LONG,
            "order_number": LONG,
            "product_number": LONG,
            "quantity": LONG,
            "unit_cost": DOUBLE,
            "unit_price": DOUBLE,
            "unit_sale_price": DOUBLE,
        },
        key=("order_detail_code",),
        foreign_keys=(
            foreign_key_to("order_header", "order_number"),
            foreign_key_to("product", "product_number"),
        ),
    ),
    TableSpec(
        "returned_item",
        {
            "return_code": LONG,
            "return_date": TEXT,
            "order_detail_code": LONG,
            "return_reason_code": LONG,
            "return_quantity": LONG,
        },
        key=("return_code",),
        foreign_keys=(
            foreign_key_to("order_details", "order_detail_code"),
            foreign_key_to("return_reason", "return_reason_code"),
        ),
    ),
)

STAFF_TABLES = (
    _code_list("course", "course_code", "course_description"),
    TableSpec(
        "sales_office",
        {
            "sales_office_code": LONG,
            "street": TEXT,
            "addition": TEXT,
            "city": TEXT,
            "region": TEXT,
            "zipcode": TEXT,
            "country_code": LONG,
        },
        key=("sales_office_code",),
    ),
    TableSpec(
        "sales_representative",
        {
            "sales_representative_code": LONG,
            **_EMPLOYEE_FIELDS,
            "sales_office_code": LONG,
            "manager_code": LONG,
        },
        key=("sales_representative_code",),
        foreign_keys=(
            foreign_key_to("sales_office", "sales_office_code"),
            foreign_key_to(
                "sales_representative", manager_code="sales_representative_code"
            ),
        ),
    ),
    TableSpec(
        "satisfaction",
        {
            "year": LONG,
            "sales_representative_code": LONG,
            "satisfaction_type_code": LONG,
        },
        key=("year", "sales_representative_code", "satisfaction_type_code"),
        foreign_keys=(
            foreign_key_to("sales_representative", "sales_representative_code"),
            foreign_key_to("satisfaction_type", "satisfaction_type_code"),
        ),
    ),
    _code_list(
        "satisfaction_type", "satisfaction_type_code", "satisfaction_type_description"
    ),
    TableSpec(
        "training",
        {"year": LONG, "sales_representative_code": LONG, "course_code": LONG},
        key=("year", "sales_representative_code", "course_code"),
        foreign_keys=(
            foreign_key_to("sales_representative", "sales_representative_code"),
            foreign_key_to("course", "course_code"),
        ),
    ),
)

CRM_TABLES = (
    _code_list("sales_territory", "sales_territory_code", "territory_name_en"),
    TableSpec(
        "age_group",
        {"age_group_code": LONG, "upper_age": LONG, "lower_age": LONG},
        key=("age_group_code",),
    ),
    TableSpec(
        "crm_country",
        {
            "country_code": LONG,
            "country_en": TEXT,
            "flag_image": TEXT,
            "sales_territory_code": LONG,
        },
        key=("country_code",),
        foreign_keys=(foreign_key_to("sales_territory", "sales_territory_code"),),
    ),
    TableSpec(
        "sales_demographic",
        {
            "demographic_code": LONG,
            "customer_codemr": LONG,
            "age_group_code": LONG,
            "sales_percent": LONG,
        },
        key=("demographic_code",),
        foreign_keys=(
            foreign_key_to("customer_headquarters", "customer_codemr"),
            foreign_key_to("age_group", "age_group_code"),
        ),
    ),
    TableSpec(
        "customer_segment",
        {
            "segment_code": LONG,
            "language": TEXT,
            "segment_name": TEXT,
            "segment_description": TEXT,
        },
        key=("segment_code",),
    ),
    _code_list("customer_type", "customer_type_code", "customer_type_en"),
    TableSpec(
        "customer_contact",
        {
            "customer_contact_code": LONG,
            "customer_site_code": LONG,
            "first_name": TEXT,
            "last_name": TEXT,
            "job_position_en": TEXT,
            "extension": TEXT,
            "fax": TEXT,
            "e_mail": TEXT,
            "gender": TEXT,
        },
        key=("customer_contact_code",),
        foreign_keys=(foreign_key_to("customer_store", "customer_site_code"),),
    ),
    TableSpec(
        "customer_store",
        {
            "customer_site_code": LONG,
            "customer_code": LONG,
            "street": TEXT,
            "addition": TEXT,
            "city": TEXT,
            "state": TEXT,
            "zipcode": TEXT,
            "country_code": LONG,
            "active_indicator": ACTIVE_FLAG,
        },
        key=("customer_site_code",),
        foreign_keys=(
            foreign_key_to("customer", "customer_code"),
            foreign_key_to("crm_country", "country_code"),
        ),
    ),
    TableSpec(
        "customer",
        {
            "customer_code": LONG,
            "customer_codemr": LONG,
            "company_name": TEXT,
            "customer_type_code": LONG,
        },
        key=("customer_code",),
        foreign_keys=(
            foreign_key_to("customer_headquarters", "customer_codemr"),
            foreign_key_to("customer_type", "customer_type_code"),
        ),
    ),
    TableSpec(
        "customer_headquarters",
        {
            "customer_codemr": LONG,
            "customer_name": TEXT,
            **_ADDRESS_FIELDS,
            "country_code": LONG,
            "phone": TEXT,
            "fax": TEXT,
            "segment_code": LONG,
        },
        key=("customer_codemr",),
        foreign_keys=(
            foreign_key_to("crm_country", "country_code"),
            foreign_key_to("customer_segment", "segment_code"),
        ),
    ),
)


@dataclass(frozen=True)
class Feed:
    """A series of CSV files that share an encoding and load into one staging table."""

    table: TableSpec
    encoding: str = "UTF-8"

    @property
    def name(self) -> str:
        """The feed name, which is the name of its staging table."""
        return self.table.name

    @property
    def number_columns(self) -> list[str]:
        """The integer columns, which are required in every file."""
        return [
            name for name, field in self.table.fields.items() if field.type == LONG.type
        ]


INVENTORY_FEED = Feed(
    TableSpec(
        "inventory_levels",
        {
            "inventory_year": LONG,
            "inventory_month": LONG,
            "product_number": LONG,
            "inventory_count": LONG,
        },
        key=("inventory_year", "inventory_month", "product_number"),
        foreign_keys=(foreign_key_to("product", "product_number"),),
    )
)
FORECAST_FEED = Feed(
    TableSpec(
        "product_forecast",
        {"product_number": LONG, "year": LONG, "month": LONG, "expected_volume": LONG},
        key=("product_number", "year", "month"),
        foreign_keys=(foreign_key_to("product", "product_number"),),
    )
)
TARGET_FEED = Feed(
    TableSpec(
        "sales_target",
        {
            "sales_staff_code": LONG,
            "sales_year": LONG,
            "sales_period": LONG,
            "retailer_name": TEXT,
            "product_number": LONG,
            "sales_target": LONG,
            "retailer_code": LONG,
        },
        key=(
            "sales_staff_code",
            "sales_year",
            "sales_period",
            "product_number",
            "retailer_code",
        ),
        foreign_keys=(
            foreign_key_to("sales_staff", "sales_staff_code"),
            foreign_key_to("product", "product_number"),
        ),
    ),
    encoding="ISO-8859-1",
)

# Both mappings are in load order.
DATABASES = {"sales": SALES_TABLES, "staff": STAFF_TABLES, "crm": CRM_TABLES}
FEEDS = {feed.name: feed for feed in (INVENTORY_FEED, FORECAST_FEED, TARGET_FEED)}

_TABLES_BY_SYSTEM = {**DATABASES, "feed": tuple(feed.table for feed in FEEDS.values())}
STAGING_TABLES = {
    spec.name: spec for specs in _TABLES_BY_SYSTEM.values() for spec in specs
}
SOURCE_SYSTEM_BY_TABLE = {
    spec.name: system for system, specs in _TABLES_BY_SYSTEM.items() for spec in specs
}
