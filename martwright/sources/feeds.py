"""Parse the raw lines of a CSV feed into typed rows, errors and per-file validation results.

Input is one row per line: ``file_name``, 1-based ``line_no``, and ``line_bytes``. Line 1 is the
header and maps the columns by name; every other non-empty line is a data line. Lines are parsed
without grouping them by file, so a file of any length can be split across tasks.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.csv import decode_line, split_fields, unquote, parse_integer
from martwright.functions.numbers import total
from martwright.functions.text import null_if_empty
from martwright.model.staging import Feed
from martwright.operators.joins import lookup, semi_join
from martwright.storage.scratch import materialize, materialize_measuring


@dataclass(frozen=True)
class ParsedFeed:
    """All lines from a set of files of one feed, parsed once.

    ``fault`` is 'bad_header' on every line of a file whose header is missing or invalid,
    'field_count' or 'bad_number' on a malformed data line, and otherwise null.
    """

    feed: Feed
    lines: DataFrame

    @property
    def good_lines(self) -> DataFrame:
        """The well-formed data lines, with file name, line number and the table's typed columns."""
        return self.lines.filter("is_data AND fault IS NULL").select(
            "file_name", "line_no", *self.feed.table.columns
        )

    @property
    def bad_lines(self) -> DataFrame:
        """The invalid data lines, with file name, line number, error code and original bytes."""
        return self.lines.filter("is_data AND fault IS NOT NULL").select(
            "file_name", "line_no", "fault", "line_bytes"
        )

    def faults(self) -> DataFrame:
        """Return the errors the sender must fix: one row per bad header, wrong field count or invalid number."""
        header_errors = (
            self.lines.filter("fault = 'bad_header'")
            .select("file_name", "fault")
            .distinct()
        )
        field_count_errors = self.lines.filter("fault = 'field_count'").select(
            "file_name", "fault", "line_no"
        )
        line_errors = field_count_errors.unionByName(
            header_errors.withColumn("line_no", F.lit(1))
        ).selectExpr(
            "file_name",
            "line_no",
            "'*' AS column_name",
            "fault AS reason",
            "string(NULL) AS raw_value",
        )
        number_errors = (
            self.lines.filter("fault = 'bad_number'")
            .select("file_name", "line_no", "raw_numbers.*")
            .unpivot(
                ["file_name", "line_no"],
                self.feed.number_columns,
                "column_name",
                "raw_value",
            )
            .filter(parse_integer("raw_value").isNull())
            .withColumn(
                "reason",
                F.when(F.trim("raw_value") == "", "blank").otherwise("not_whole"),
            )
        )
        return line_errors.unionByName(number_errors)


@dataclass(frozen=True)
class ValidatedFeed:
    """Per-file validation results, and the ``rows`` of the files that passed.

    ``verdicts`` has ``file_name``, ``data_lines``, ``bad_lines``, ``status`` and ``rows_loaded``.
    """

    verdicts: DataFrame
    rows: DataFrame
    data_lines: int
    refused_files: int


def parse_feed(feed: Feed, raw_lines: DataFrame) -> ParsedFeed:
    """Decode, split and cast the lines of any number of files, using each file's own header."""
    decoded_df = raw_lines.withColumn("text", decode_line("line_bytes", feed.encoding))
    split_df = decoded_df.withColumn("fields", split_fields("text"))
    layouts = materialize(
        _parse_header_layouts(feed, split_df.filter("line_no = 1")), "layouts"
    )
    typed_df = _convert_fields(
        feed, _extract_raw_fields(feed, lookup(split_df, layouts, "file_name"))
    )

    # Keep the raw values only for lines with errors.
    raw_numbers = F.struct(
        *(F.col(f"raw_{name}").alias(name) for name in feed.number_columns)
    )
    has_error = F.isnotnull("fault")
    lines = typed_df.select(
        "file_name",
        "line_no",
        "is_data",
        "fault",
        F.when(has_error, F.col("line_bytes")).alias("line_bytes"),
        F.when(has_error, raw_numbers).alias("raw_numbers"),
        *feed.table.columns,
    )
    return ParsedFeed(feed, materialize(lines, feed.name))


def _extract_raw_fields(feed: Feed, lines: DataFrame) -> DataFrame:
    """Extract each column's text as ``raw_<column>``, and flag header and field count errors."""
    is_data = F.expr("line_no <> 1 AND length(line_bytes) > 0")
    has_wrong_field_count = is_data & (F.size("fields") != F.col("width"))
    error_code = F.when(F.isnull("width"), "bad_header").when(
        has_wrong_field_count, "field_count"
    )
    raw_cols = {
        f"raw_{name}": unquote(F.get("fields", f"at_{name}"))
        for name in feed.table.columns
    }
    return lines.withColumns({"is_data": is_data, "fault": error_code, **raw_cols})


def _convert_fields(feed: Feed, lines: DataFrame) -> DataFrame:
    int_cols = {name: parse_integer(f"raw_{name}") for name in feed.number_columns}
    text_cols = {
        name: null_if_empty(f"raw_{name}")
        for name in feed.table.columns
        if name not in int_cols
    }
    has_bad_number = F.col("is_data") & reduce(or_, map(F.isnull, int_cols))
    return lines.withColumns(int_cols | text_cols).withColumn(
        "fault", F.coalesce("fault", F.when(has_bad_number, "bad_number"))
    )


def _parse_header_layouts(feed: Feed, headers: DataFrame) -> DataFrame:
    """Return each header's column positions and, if the header is valid, its field count as ``width``.

    A valid header has every numeric column and no duplicate or unknown columns. This is deliberately not
    a filter: Spark would combine it with the filter that selects the headers and evaluate it on every line.
    """

    def normalize_name(field: Column) -> Column:
        return F.translate(F.trim(unquote(field)), ascii_uppercase, ascii_lowercase)

    names_df = headers.select(
        "file_name", F.transform("fields", normalize_name).alias("names")
    )
    all_known_and_unique = F.size(
        F.array_intersect("names", F.lit(feed.table.columns))
    ) == F.size("names")
    has_required_cols = F.size(F.array_except(F.lit(feed.number_columns), "names")) == 0
    position_exprs = (
        f"int(array_position(names, '{name}')) - 1 AS at_{name}"
        for name in feed.table.columns
    )
    validated_df = names_df.withColumn(
        "width", F.when(all_known_and_unique & has_required_cols, F.size("names"))
    )
    return validated_df.selectExpr("file_name", "width", *position_exprs)


def validate_files(
    parsed: ParsedFeed, existing_df: DataFrame | None = None
) -> ValidatedFeed:
    """Validate each file, accepting or rejecting it as a whole.

    A file's ``status`` is the first that applies: 'bad_header'; 'bad_line'; 'repeated_key' if it
    has a duplicate key; 'key_exists' if it shares a key with ``existing_df``, or with a file whose
    name sorts earlier and that has none of the first three errors; otherwise 'loaded'.
    """
    files, file_metrics = materialize_measuring(
        _find_file_errors(parsed), "files", data_lines=total("data_lines")
    )
    valid_lines = parsed.good_lines
    candidate_lines = semi_join(valid_lines, files.filter("flaw IS NULL"), "file_name")
    conflicts = _find_key_conflicts(parsed.feed, candidate_lines, existing_df)

    status = F.coalesce("flaw", "clash", F.lit("loaded"))
    results = lookup(files, conflicts, "file_name").select(
        "file_name",
        "data_lines",
        "bad_lines",
        status.alias("status"),
        F.when(status == "loaded", F.col("data_lines"))
        .otherwise(0)
        .alias("rows_loaded"),
    )
    results, reject_metrics = materialize_measuring(
        results, "verdicts", files=F.expr("count_if(status <> 'loaded')")
    )
    accepted_df = semi_join(
        valid_lines, results.filter("status = 'loaded'"), "file_name"
    )
    return ValidatedFeed(
        results,
        accepted_df.select(parsed.feed.table.columns),
        file_metrics["data_lines"],
        reject_metrics["files"],
    )


def _get_bitmap_position(feed: Feed) -> tuple[dict[str, Column], Column]:
    """Map a line's key to a block and a bit in its 64-bit bitmap, so that adjacent keys are shuffled as one row.

    The bit is derived from a foreign key column where possible, since a file lists many codes for few periods.
    """
    foreign_key_cols = {
        name for foreign_key in feed.table.foreign_keys for name in foreign_key.columns
    }
    numeric_key_cols = [name for name in feed.table.key if name in feed.number_columns]
    block_cols = {name: F.col(name) for name in feed.table.key}
    if not numeric_key_cols:
        return block_cols, F.lit(1)
    packed_col = (
        [name for name in numeric_key_cols if name in foreign_key_cols]
        or numeric_key_cols
    )[-1]
    return {**block_cols, packed_col: F.shiftright(packed_col, 6)}, F.expr(
        f"1L << int(`{packed_col}` & 63)"
    )


def _build_key_bitmaps(feed: Feed, lines: DataFrame, *scope: str) -> DataFrame:
    """Aggregate the line ``count`` and key bitmap ``bits`` by ``scope`` and block, reusing the key column names."""
    block_cols, bit_mask = _get_bitmap_position(feed)
    encoded_df = lines.withColumn("_bit", bit_mask).withColumns(block_cols)
    return encoded_df.groupBy(*scope, *block_cols).agg(
        F.count("*").alias("count"), F.bit_or("_bit").alias("bits")
    )


def _find_file_errors(parsed: ParsedFeed) -> DataFrame:
    """Return each file's line counts and, as ``flaw``, any error that is independent of other files."""
    bitmaps = _build_key_bitmaps(
        parsed.feed, parsed.lines, "file_name", "is_data", "fault"
    )
    file_error = (
        F.when(F.expr("any(fault = 'bad_header')"), "bad_header")
        .when(F.expr("any(fault IS NOT NULL)"), "bad_line")
        .when(F.expr("any(is_data AND count > bit_count(bits))"), "repeated_key")
    )
    return bitmaps.groupBy("file_name").agg(
        F.expr("sum(if(is_data, count, 0)) AS data_lines"),
        F.expr("sum(if(is_data AND fault IS NOT NULL, count, 0)) AS bad_lines"),
        file_error.alias("flaw"),
    )


def _find_key_conflicts(
    feed: Feed, candidate_lines: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return the files with a key that is already in ``existing_df`` or in a file whose name sorts earlier.

    A file has one row per block of keys, so window partition size is bounded by the number of files.
    """
    key_cols = feed.table.key
    keys_df = candidate_lines.select("file_name", *key_cols)
    if existing_df is not None:
        keys_df = keys_df.unionByName(
            existing_df.select(*key_cols), allowMissingColumns=True
        )
    window = Window.partitionBy(*key_cols).orderBy(F.asc_nulls_first("file_name"))
    seen_bits = F.bit_or("bits").over(window.rowsBetween(Window.unboundedPreceding, -1))
    conflicts = (
        _build_key_bitmaps(feed, keys_df, "file_name")
        .withColumn("taken", seen_bits)
        .filter("(bits & taken) <> 0")
    )
    return conflicts.select("file_name", F.lit("key_exists").alias("clash")).distinct()
