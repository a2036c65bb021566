"""Validate primary key uniqueness and referential integrity across a whole schema.

Every row emits its own key and its foreign keys. The first pass packs these into bitmap blocks of
64 consecutive values, which shrinks the shuffle of dense keys by up to 64 times and collapses hot
keys. A block with more primary key rows than set bits contains a duplicate, and a bit that is set
by a child but not by its parent indicates a missing parent. Only tables with such blocks are scanned
again, to count the rows per value, so a valid schema costs one scan of each key and no join. Both passes
aggregate map-side, so shuffle size depends on the distinct keys rather than the row count. Only a table
with several violated foreign keys is first joined to their suspect blocks, so that each orphan counts once.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import case_when, key_text, quote_literal
from martwright.model.spec import INT, LONG, ForeignKey, TableSpec
from martwright.operators.joins import union_all
from martwright.session import create_small_df
from martwright.storage.scratch import materialize_measuring

Tables = Mapping[TableSpec, DataFrame]
Link = tuple[TableSpec, ForeignKey]

# Up to three trailing integer key columns are encoded as numbers, and the rest as text in ``prefix``. ``integers``
# counts the former, and is -1 for a key containing a null. Unused parts are 0 or empty, since nulls are slow to group.
_NUMERIC_COLUMNS = ["major", "minor", "number"]
_VALUE_COLUMNS = ["integers", "prefix", *_NUMERIC_COLUMNS]
_BLOCK_COLUMNS = ["key_id", "integers", "prefix", "major", "minor", "block"]
_NON_NULL_KEY_PREDICATE = "(integers >= 0)"
_FINDINGS_SCHEMA = (
    "table_name string, column_name string, parent_table string, rule string, key_text string, row_count bigint,"
    " orphan_rows bigint"
)

# With at least this many foreign keys, aggregating them in a separate scan is cheaper than exploding a row per value.
_FOREIGN_KEY_THRESHOLD = 6


@dataclass(frozen=True)
class _KeyUse:
    """The columns of a table that define the key ``key_id`` or, if ``parent`` is set, reference it."""

    key_id: int
    spec: TableSpec
    columns: tuple[str, ...]
    parent: str | None = None


def get_foreign_key_links(tables: Iterable[TableSpec]) -> list[Link]:
    """Return the foreign keys whose child and parent are both in ``tables``."""
    specs = {spec.name: spec for spec in tables}
    return [
        (spec, key)
        for spec in specs.values()
        for key in spec.foreign_keys
        if key.parent in specs
    ]


def key_findings(
    tables: Tables,
    unique: Iterable[TableSpec] = (),
    links: Sequence[Link] = (),
    count_orphans: bool = True,
) -> DataFrame:
    """Return the values that violate the primary keys of the ``unique`` tables or the foreign keys in ``links``.

    Primary key violations are 'repeated' or 'null_in_key'; keys containing nulls never count as duplicates.
    A fully non-null foreign key with no match in its ``parent_table`` is a 'missing_parent'. Each finding
    includes its ``row_count`` and, with ``count_orphans``, ``orphan_rows``: the number of those rows for
    which it is the first missing parent.
    """
    unique = list(unique)
    uses = _list_key_uses(tables, unique, links)
    suspect_blocks, violated_key_ids = materialize_measuring(
        _find_suspect_blocks(
            _build_key_bitmaps(tables, uses), primary_keys=len(unique)
        ),
        "suspect-keys",
        holders=F.expr("collect_set(if(crowded, key_id, NULL))"),
        users=F.expr("collect_set(if(missing <> 0, key_id, NULL))"),
    )
    uses = [
        use
        for use in uses
        if use.key_id in violated_key_ids["users" if use.parent else "holders"]
    ]
    if not uses:
        findings = create_small_df(suspect_blocks.sparkSession, [], _FINDINGS_SCHEMA)
    elif count_orphans:
        marked_tables = {
            spec: _mark_orphan_rows(spec, df, uses, suspect_blocks)
            for spec, df in tables.items()
        }
        findings = _count_key_violations(marked_tables, uses, suspect_blocks)
    else:
        findings = _count_key_violations(tables, uses, suspect_blocks)
    return findings if count_orphans else findings.drop("orphan_rows")


def count_orphan_rows(tables: Tables, findings: DataFrame) -> dict[str, int]:
    """Return orphan row counts by table name from the output of ``key_findings``, omitting tables with none.

    A row with several missing parents counts once.
    """
    table_names = [spec.name for spec in tables]
    orphan_findings = findings.filter(
        (F.col("rule") == "missing_parent") & F.col("table_name").isin(table_names)
    )
    return dict(
        orphan_findings.groupBy("table_name").agg(F.sum("orphan_rows")).collect()
    )


def _mark_orphan_rows(
    spec: TableSpec, df: DataFrame, uses: Sequence[_KeyUse], suspect_blocks: DataFrame
) -> DataFrame:
    """If a row can have several missing parents, add ``_first_missing``: the index in ``uses`` of the first.

    Each foreign key is joined only to its own suspect blocks, which are usually few enough to broadcast. Non-orphan
    rows are dropped, unless the table's primary key also has violations.
    """
    foreign_keys = {
        use_id: use
        for use_id, use in enumerate(uses)
        if use.spec is spec and use.parent
    }
    if len(foreign_keys) < 2:
        return df
    df = df.withColumn("_first_missing", F.lit(None).cast("int"))
    for use_id, use in foreign_keys.items():
        *leading_parts, number = _encode_non_null_key(use)
        block = {
            f"_{name}": value
            for name, value in zip(
                _BLOCK_COLUMNS[1:], [*leading_parts, f"({number} >> 6)"]
            )
        }
        key_blocks = suspect_blocks.filter(
            f"key_id = {use.key_id} AND missing <> 0"
        ).select(*_BLOCK_COLUMNS[1:], "missing")
        in_block = " AND ".join(
            [
                _build_not_null_predicate(use),
                *(f"{name} = {value}" for name, value in block.items()),
            ]
        )
        df = df.join(key_blocks.toDF(*block, "_missing"), F.expr(in_block), "left")
        first_missing_expr = f"coalesce(_first_missing, if(bit_get(_missing, int({number} & 63)) = 1, {use_id}, NULL))"
        df = df.withColumn("_first_missing", F.expr(first_missing_expr)).drop(
            *block, "_missing"
        )
    needs_all_rows = any(use.spec is spec and not use.parent for use in uses)
    return df if needs_all_rows else df.filter("_first_missing IS NOT NULL")


def _list_key_uses(
    tables: Tables, unique: Sequence[TableSpec], links: Sequence[Link]
) -> list[_KeyUse]:
    """Assign key IDs, starting with the keys that must be unique, and list their references and definitions."""
    specs = {spec.name: spec for spec in tables}
    key_ids = {(spec, spec.key): key_id for key_id, spec in enumerate(unique)}
    references = []
    for child, key in links:
        key_id = key_ids.setdefault(
            (specs[key.parent], key.parent_columns), len(key_ids)
        )
        references.append(_KeyUse(key_id, child, key.columns, key.parent))
    return references + [
        _KeyUse(key_id, spec, columns) for (spec, columns), key_id in key_ids.items()
    ]


def _build_key_bitmaps(tables: Tables, uses: Sequence[_KeyUse]) -> DataFrame:
    """Encode all key values as ``bits`` in bitmap blocks. Only foreign key values may be merged into one row."""

    def aggregate_foreign_keys(spec: TableSpec) -> DataFrame:
        # Aggregate before the union so that values go directly from the scan into their bitmap blocks.
        key_values = _extract_foreign_keys(
            tables[spec], [use for use in uses if use.parent and use.spec is spec]
        )
        blocks = (
            _add_bitmap_position(key_values)
            .groupBy(_BLOCK_COLUMNS)
            .agg(F.bit_or("bit").alias("bits"))
        )
        return blocks.withColumn("holds", F.lit(False))

    foreign_key_counts = Counter(use.spec for use in uses if use.parent)
    wide_specs = [
        spec
        for spec, count in foreign_key_counts.items()
        if count >= _FOREIGN_KEY_THRESHOLD
    ]
    exploded = _add_bitmap_position(
        _explode_key_values(
            tables, [use for use in uses if not (use.parent and use.spec in wide_specs)]
        )
    )
    return union_all(
        [
            exploded.selectExpr(*_BLOCK_COLUMNS, "bit AS bits", "holds"),
            *map(aggregate_foreign_keys, wide_specs),
        ]
    )


def _extract_foreign_keys(df: DataFrame, uses: Sequence[_KeyUse]) -> DataFrame:
    """Unpivot a table's foreign keys into ``key_id`` and value columns in one scan, skipping keys containing nulls."""
    names = ["is_complete", "key_id", *_VALUE_COLUMNS]
    exprs = [
        expr
        for use in uses
        for expr in (
            _build_not_null_predicate(use),
            str(use.key_id),
            *_encode_non_null_key(use),
        )
    ]
    column_groups = [
        [f"{name}_{index}" for name in names] for index in range(len(uses))
    ]
    in_clause = ", ".join(f"({', '.join(group)})" for group in column_groups)
    # Use SQL UNPIVOT because DataFrame.unpivot supports only a single value column.
    unpivoted = df.sparkSession.sql(
        f"SELECT * FROM {{cells}} UNPIVOT INCLUDE NULLS (({', '.join(names)}) FOR label IN ({in_clause}))",
        cells=df.selectExpr(*exprs).toDF(*chain(*column_groups)),
    )
    return unpivoted.filter("is_complete").select("key_id", *_VALUE_COLUMNS)


def _find_suspect_blocks(bitmaps: DataFrame, primary_keys: int) -> DataFrame:
    defined_bits = "bit_or(if(holds, bits, 0))"
    blocks = bitmaps.groupBy(_BLOCK_COLUMNS).agg(
        F.expr(
            f"key_id < {primary_keys} AND (count_if(holds) > bit_count({defined_bits}) OR NOT {_NON_NULL_KEY_PREDICATE}) AS crowded"
        ),
        F.expr(f"bit_or(bits) & ~{defined_bits} AS missing"),
    )
    return blocks.filter("crowded OR missing <> 0")


def _count_key_violations(
    tables: Tables, uses: Sequence[_KeyUse], suspect_blocks: DataFrame
) -> DataFrame:
    key_values = _explode_key_values(tables, uses)
    count_exprs = F.count("*").alias("row_count"), F.expr(
        "count_if(is_first AND NOT holds) AS orphan_rows"
    )
    key_counts = _add_bitmap_position(
        key_values.groupBy("use_id", "key_id", "holds", *_VALUE_COLUMNS).agg(
            *count_exprs
        )
    )
    candidates = key_counts.filter(
        f"NOT holds OR NOT {_NON_NULL_KEY_PREDICATE} OR row_count > 1"
    )
    suspect_blocks = suspect_blocks.select(
        F.struct(_BLOCK_COLUMNS).alias("suspect"), "crowded", "missing"
    )
    suspect_keys = candidates.join(
        suspect_blocks, F.struct(_BLOCK_COLUMNS) == F.col("suspect")
    )
    labels = {
        "table_name": [quote_literal(use.spec.name) for use in uses],
        "column_name": [quote_literal(",".join(use.columns)) for use in uses],
        "parent_table": [
            quote_literal(use.parent) if use.parent else "NULL" for use in uses
        ],
    }
    return suspect_keys.filter("if(holds, crowded, (bit & missing) <> 0)").selectExpr(
        *(
            f"elt(use_id + 1, {', '.join(literals)}) AS {name}"
            for name, literals in labels.items()
        ),
        f"if(holds, if({_NON_NULL_KEY_PREDICATE}, 'repeated', 'null_in_key'), 'missing_parent') AS rule",
        f"if({_NON_NULL_KEY_PREDICATE}, {case_when('use_id', dict(enumerate(map(_decode_key, uses))))}, prefix) AS key_text",
        "row_count",
        "orphan_rows",
    )


def _explode_key_values(tables: Tables, uses: Sequence[_KeyUse]) -> DataFrame:
    """Return one row per input row and key use, with the encoded key value. Scans each table once.

    For rows marked by ``_mark_orphan_rows``, ``is_first`` is true only for the use with the first missing parent.
    """
    exprs = defaultdict(dict)
    for use_id, use in enumerate(uses):
        is_first = (
            "_first_missing <=> _use_id"
            if "_first_missing" in tables[use.spec].columns
            else True
        )
        exprs[use.spec][use_id] = [
            use.key_id,
            not use.parent,
            is_first,
            *_encode_key(use),
        ]

    def explode_table(spec: TableSpec) -> DataFrame:
        # Explode constant IDs and select each value with CASE, since ``stack`` would build a record per use.
        exploded = tables[spec].selectExpr(
            "*", f"explode(array({', '.join(map(str, exprs[spec]))})) AS _use_id"
        )
        case_exprs = (
            case_when("_use_id", dict(zip(exprs[spec], column)))
            for column in zip(*exprs[spec].values())
        )
        return exploded.selectExpr("_use_id", *case_exprs).toDF(
            "use_id", "key_id", "holds", "is_first", *_VALUE_COLUMNS
        )

    return union_all([explode_table(spec) for spec in exprs]).filter(
        f"{_NON_NULL_KEY_PREDICATE} OR holds"
    )


def _add_bitmap_position(key_values: DataFrame) -> DataFrame:
    """Add each key value's bitmap ``block`` index and ``bit`` mask."""
    return key_values.selectExpr(
        "*", "number >> 6 AS block", "1L << int(number & 63) AS bit"
    )


def _split_key_columns(use: _KeyUse) -> tuple[Sequence[str], Sequence[str]]:
    """Split a key's columns into those encoded as text and those encoded as numbers."""
    trailing_columns = reversed(use.columns[-len(_NUMERIC_COLUMNS) :])
    int_columns = list(
        takewhile(
            lambda name: use.spec.fields[name].type in (INT.type, LONG.type),
            trailing_columns,
        )
    )[::-1]
    return use.columns[: len(use.columns) - len(int_columns)], int_columns


def _build_not_null_predicate(use: _KeyUse) -> str:
    return " AND ".join(f"`{column}` IS NOT NULL" for column in use.columns)


def _encode_non_null_key(use: _KeyUse) -> list[str]:
    """Return SQL expressions for the integer count, text prefix and numeric parts of a key without nulls."""
    text_columns, int_columns = _split_key_columns(use)
    padding = ["0L"] * (len(_NUMERIC_COLUMNS) - len(int_columns))
    return [
        str(len(int_columns)),
        key_text(text_columns),
        *padding,
        *(f"bigint(`{name}`)" for name in int_columns),
    ]


def _encode_key(use: _KeyUse) -> list[str]:
    """Encode like ``_encode_non_null_key``, falling back to text for the whole key if it contains a null."""
    as_text = ["-1", key_text(use.columns), *["0L"] * len(_NUMERIC_COLUMNS)]
    return [
        f"if({_build_not_null_predicate(use)}, {expr}, {fallback})"
        for expr, fallback in zip(_encode_non_null_key(use), as_text)
    ]


def _decode_key(use: _KeyUse) -> str:
    """Return a SQL expression that reconstructs a non-null key's text from its prefix and numeric parts."""
    text_columns, int_columns = _split_key_columns(use)
    numeric_parts = _NUMERIC_COLUMNS[len(_NUMERIC_COLUMNS) - len(int_columns) :]
    return key_text(["prefix", *numeric_parts] if text_columns else numeric_parts)
