"""Generate small landing directories for tests. All names, addresses and corrupted lines are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.model.staging import FEEDS, STAGING_TABLES, Feed
from martwright.sources.landing import POOL_SCHEMAS, UNPOOLED_TABLES, get_pool_tables

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
}

EXTRACT_DATES = [
    datetime.date.fromisoformat(day)
    for day in ("2022-01-03", "2023-01-01", "2023-05-15", "2024-02-29")
]

_WORDS = [
    "Alder",
    "alder ",
    "ALDER",
    "Birch",
    "",
    " ",
    "Café",
    "Cafe\u0301",
    "Ёлка",
    "📦" * 50,
    "x" * 101,
    "NA",
    None,
]
_STREETS = [
    *("Mill Lane 1", "mill lane 12 ", "MillLane 1", "Mil Lan 1", "Hill Lane 21"),
    *("📦 Quay", "📮 Quay 2", "a", "", None),
]
_INVALID_DATES = [
    *(
        "2023-02-29",
        "9999-12-31",
        "1899-12-31",
        "7/4/23",
        "2023-1-05",
        "13-13-2023",
        "2023-01-05T00:00",
    ),
    *("\t2023-01-05", "2023-01-05\n", "２０２３-01-05", "", "  ", None),
]
_EDGE_CASE_AMOUNTS = [
    *(0.0, -0.0, 0.004, 0.005, 1.005, 2.675, -1.005, -7.5, 1e-300),
    *(9999999999999.99, 99999999999999.0, 1e300, float("nan"), float("inf"), None),
]
_EDGE_CASE_NUMBERS = [
    "",
    " ",
    "n/a",
    "7.5",
    "7.",
    "1e3",
    "1 200",
    "9" * 19,
    "\t7",
    "٧",
    '"7',
    '"7"x',
    '7"',
]


def write_landing(folder: Path, **tables: list[dict]) -> str:
    """Write the twelve landing tables. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    schemas = {
        **POOL_SCHEMAS,
        **{
            landing_name: STAGING_TABLES[name].schema
            for landing_name, name in UNPOOLED_TABLES.items()
        },
    }
    for name, ddl in schemas.items():
        columns = (column.replace("`", "").split() for column in ddl.split(", "))
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_feed_lines(feed_name: str, file_name: str, *lines: bytes) -> list[dict]:
    """Build the ``feed_line`` rows for one file."""
    return [
        {
            "source_table": feed_name,
            "file_name": file_name,
            "line_no": line_no,
            "line_bytes": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


class EdgeCaseTables:
    """Generator of random edge-case tables. The only guaranteed constraint is that undated keys are unique.

    With ``loadable``, the latest extracts have no duplicate keys or invalid flags, so they pass staging validation.
    """

    def __init__(self, seed: int, loadable: bool):
        self._random = random.Random(seed)
        self._loadable = loadable

    def write(self, folder: Path) -> str:
        """Generate the tables and write them to a landing directory."""
        return write_landing(
            folder,
            code_list=self._code_list(),
            premises=self._extracts("premises", "premises_code", self._premises),
            person=self._extracts("person", "person_code", self._person),
            staff_record=self._staff_records(),
            sales_demographic=self._demographics(),
            feed_line=[line for feed in FEEDS.values() for line in self._feed(feed)]
            + make_feed_lines("other", "z", b"x"),
            order_header=self._keyed("order_number", 120, self._order),
            order_details=self._keyed("order_detail_code", 500, self._line),
            returned_item=self._keyed("return_code", 150, self._return),
            product=self._keyed("product_number", 14, self._product),
            customer_company=self._keyed("customer_code", 8, self._company),
            customer_headquarters=self._keyed("customer_codemr", 6, self._headquarters),
        )

    def _pick(self, normal_values, edge_cases=(None,), edge_case_rate=0.15):
        return self._random.choice(
            edge_cases if self._random.random() < edge_case_rate else normal_values
        )

    def _code(self, count):
        return self._pick(range(count), [None, -1, 999, 2**62])

    def _texts(self, *columns):
        return {column: self._random.choice(_WORDS) for column in columns}

    def _date(self):
        day = self._pick(
            [
                datetime.date(2021, 11, 1)
                + datetime.timedelta(self._random.randrange(950))
            ],
            EXTRACT_DATES,
        )
        return self._pick([f"{day}", f" {day}  ", f"{day:%d-%m-%Y}"], _INVALID_DATES)

    def _amount(self):
        return self._pick(
            [self._random.randrange(1, 90_000) / 1000], _EDGE_CASE_AMOUNTS
        )

    def _quantity(self):
        return self._pick(range(1, 20), [None, 0, -3, 10**6])

    def _keys(self, count):
        return [
            key
            for key in range(-1, count)
            if self._random.random() < (0.5 if key < 0 else 0.9)
        ]

    def _keyed(self, key_column, count, make_row):
        return [{key_column: code, **make_row()} for code in self._keys(count)]

    def _code_list(self):
        age_ranges = [
            (0, 20),
            (21, 30),
            (31, 40),
            (41, 50),
            (51, 60),
            (61, 70),
            (0, 20),
            (71, 99),
            (None, 20),
        ]
        return [
            {
                "source_table": table,
                "code": code,
                "parent_code": self._code(3),
                **dict(zip(("lower_age", "upper_age"), age_ranges[code])),
                **self._texts(
                    "code_name",
                    "language",
                    "description",
                    "currency_name",
                    "flag_image",
                ),
            }
            for table in (*get_pool_tables("code_list"), "Country")
            for code in self._keys(8 if table == "age_group" else 4)
        ]

    def _extracts(self, pool, key_column, make_row):
        rows = []
        initial_states = {code: make_row() for code in range(-1, 12)}
        for table in (*get_pool_tables(pool), "retired_table"):
            days = [day for day in EXTRACT_DATES if self._random.random() < 0.85]
            for code, state in initial_states.items():
                for day in days:
                    changes = {
                        column: value
                        for column, value in make_row().items()
                        if self._random.random() < 0.06
                    }
                    state = {**state, **changes}
                    row = {
                        key_column: code,
                        "source_table": table,
                        "extract_date": day,
                        **state,
                    }
                    num_copies = self._pick([1], [0])
                    if self._random.random() < 0.04 and not (
                        self._loadable and day == days[-1]
                    ):
                        num_copies, row["active_indicator"] = self._random.choice(
                            [(3, 1), (1, None), (2, 2), (1, -1)]
                        )
                    rows += [row] * num_copies
        self._random.shuffle(rows)
        return rows

    def _premises(self):
        return {
            "customer_code": self._code(8),
            "address1": self._random.choice(_STREETS),
            "city": self._pick(["Alder", " alder"], _WORDS),
            "postal_zone": self._pick(["1 AB", "1ab", "2 CD", "3 EF"], _WORDS),
            "country_code": self._code(2),
            "active_indicator": self._random.randrange(2),
            **self._texts("address2", "region"),
        }

    def _person(self):
        text_fields = self._texts(
            "first_name",
            "last_name",
            "position_en",
            "work_phone",
            "extension",
            "fax",
            "email",
        )
        text_fields |= self._texts("gender")
        return {
            **text_fields,
            "date_hired": self._date(),
            "premises_code": self._code(12),
            "manager_code": self._code(12),
        }

    def _staff_records(self):
        keys = [
            (
                self._pick(["training", "satisfaction"], ["other"]),
                self._pick([2022, 2023], [None, 23, 2**40]),
                self._code(12),
                self._code(4),
            )
            for _ in range(120)
        ]
        return [
            {
                "source_table": table,
                "record_year": year,
                "sales_representative_code": person_code,
                "course_code": code if table == "training" else None,
                "satisfaction_type_code": None if table == "training" else code,
            }
            for i, (table, year, person_code, code) in enumerate(keys)
            if not self._loadable or None in keys[i] or keys.index(keys[i]) == i
        ]

    def _demographics(self):
        codes = [*range(30), *[None] * 10, *([] if self._loadable else [7, 7])]
        rows = [
            {
                "demographic_code": code,
                "customer_codemr": self._code(7),
                "age_group_code": self._code(8),
                "sales_percent": self._pick(range(60), [None, -5, 250]),
            }
            for code in codes
        ]
        return rows + rows[30:34]

    def _order(self):
        foreign_keys = (
            "retailer_site_code",
            "retailer_contact_code",
            "sales_staff_code",
            "sales_branch_code",
        )
        codes = {column: self._code(12) for column in foreign_keys}
        return {
            **codes,
            **self._texts("retailer_name"),
            "order_date": self._date(),
            "order_method_code": self._code(4),
        }

    def _line(self):
        prices = {
            column: self._amount()
            for column in ("unit_cost", "unit_price", "unit_sale_price")
        }
        codes = {"order_number": self._code(120), "product_number": self._code(14)}
        return {**codes, "quantity": self._quantity(), **prices}

    def _return(self):
        return {
            "return_date": self._date(),
            "order_detail_code": self._code(150),
            "return_reason_code": self._code(4),
            "return_quantity": self._quantity(),
        }

    def _product(self):
        return {
            "introduction_date": self._date(),
            "product_type_code": self._code(4),
            "production_cost": self._amount(),
            "margin": self._amount(),
            **self._texts("product_image", "language", "product_name", "description"),
        }

    def _company(self):
        return {
            "customer_codemr": self._code(7),
            "customer_type_code": self._code(4),
            **self._texts("company_name"),
        }

    def _headquarters(self):
        text_fields = self._texts(
            "customer_name",
            "address1",
            "address2",
            "city",
            "region",
            "postal_zone",
            "phone",
            "fax",
        )
        return {
            **text_fields,
            "country_code": self._code(4),
            "segment_code": self._code(4),
        }

    def _feed(self, feed: Feed):
        rows = []
        for file_index in range(30):
            columns = self._random.sample(feed.table.columns, len(feed.table.columns))
            edge_case_columns = [
                columns[1:],
                [*columns, columns[0]],
                [*columns, "amount"],
                feed.number_columns,
            ]
            columns = self._pick([columns], edge_case_columns, 0.2)
            header = [
                self._random.choice([name, name.upper(), f" {name} ", f'"{name}"'])
                for name in columns
            ]
            year, month = self._pick([2022, 2023], [23, 2025, 10**17]), self._pick(
                range(1, 13), [0, 13]
            )
            products = self._random.sample(range(-1, 15), self._random.randrange(9))
            lines = [
                self._record(columns, year, month, product) for product in products
            ]
            lines = [
                ",".join(header),
                *lines,
                *self._pick([[]], [[""], [" "], lines[:1]], 0.25),
            ]
            suffixes = [self._pick([b""], [b"\xe9", b","], 0.01) for _ in lines]
            encoded = [
                line.encode(feed.encoding, "replace") + suffix
                for line, suffix in zip(lines, suffixes)
            ]
            lines_to_skip = self._pick([0], [1], 0.05)
            rows += make_feed_lines(
                feed.name, f"2024-01-{file_index:02}_{feed.name}.csv", *encoded
            )[lines_to_skip:]
        return rows

    def _record(self, columns, year, month, product):
        def generate_field(column):
            if column == "retailer_name":
                return self._random.choice(
                    ["", '""', " Alder ", '"Café, ""Zuid"""', 'say "hi"', "NA", '"a,b"']
                )
            if column.endswith("_code"):
                value = self._random.randrange(-1, 14)
            else:
                values_by_suffix = {
                    "year": year,
                    "month": month,
                    "period": month,
                    "number": product,
                }
                value = values_by_suffix.get(
                    column.rpartition("_")[2],
                    self._pick(range(500), [0, -4, 10**13, 10**15]),
                )
            return self._pick(
                [f"{value}", f" {value} ", f"{value:+03}.00", f'"{value}"'],
                _EDGE_CASE_NUMBERS,
                0.01,
            )

        return ",".join(map(generate_field, columns))
