"""Parse raw text lines into typed columns.

Each parser keeps ``line_id`` and ``line`` and adds ``status``: 'ok', or the reason the line is unusable.
The typed columns are null unless the status is 'ok'. Malformed input never raises an error.
"""

import ast
import warnings
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    schema_of_variant,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from nextpick.functions.numbers import is_finite
from nextpick.functions.text import tokens

RATINGS_HEADER = "userId,movieId,rating,timestamp"
EVENT_SEPARATOR = "||"
# Without this, Spark rejects an entire JSON line if any nested value contains a duplicate key.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": True}

_ID_PATTERN = "[0-9]{1,18}"
_SMALL_ID_PATTERN = "[0-9]{1,9}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_REVIEW_KEYS = (
    "reviewerID",
    "asin",
    "unixReviewTime",
    "overall",
    "helpful",
    "reviewText",
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_PRODUCT_TYPE = pa.struct(
    {
        "asin": pa.string(),
        "title": pa.string(),
        "brand": pa.string(),
        "price": pa.float64(),
        "categories": pa.list_(pa.list_(pa.string())),
    }
)


def valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status = 'ok'").drop("status", "line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status = 'rejected'").select("line_id", "line")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user,movie,rating,time`` CSV lines of unsigned numbers. The header line gets status 'header'."""
    line, fields = col("line"), split("line", ",")
    is_valid = _matches_fully(
        line, rf"{_ID_PATTERN},{_ID_PATTERN},{_ID_PATTERN}(?:\.[0-9]+)?,{_ID_PATTERN}"
    )
    status = when(is_valid, "ok").when(line == RATINGS_HEADER, "header")
    return _select_parsed_columns(
        lines,
        status,
        user_id=fields[0].cast("bigint"),
        movie_id=fields[1].cast("bigint"),
        rating=fields[2].cast("double"),
        rated_at=fields[3].cast("bigint"),
    )


def parse_sequence_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user,movie:time||movie:time`` lines into ``user_id`` and ``events``, preserving event order."""

    def parse_event(pair: Column) -> Column:
        movie_id, rated_at = (
            substring_index(pair, ":", side).cast("bigint") for side in (1, -1)
        )
        return struct(movie_id.alias("movie_id"), rated_at.alias("rated_at"))

    user_id = substring_index("line", ",", 1)
    # Validate each pair separately: a regex with a repeated group overflows the stack on long lines.
    pairs = split(substr("line", length(user_id) + 2), rf"\Q{EVENT_SEPARATOR}\E")
    is_valid = _matches_fully(user_id, _ID_PATTERN) & forall(
        pairs, lambda pair: _matches_fully(pair, f"{_ID_PATTERN}:{_ID_PATTERN}")
    )
    return _select_parsed_columns(
        lines,
        when(is_valid, "ok"),
        user_id=user_id.cast("bigint"),
        events=transform(pairs, parse_event),
    )


def parse_point_lines(lines: DataFrame, allow_unlabelled: bool = False) -> DataFrame:
    """Parse LIBSVM-style lines into ``label``, 0-based ``feature_indices`` and ``feature_values``.

    The format is ``label index:value ...``. With ``allow_unlabelled``, a '?' label is accepted and parsed as null.
    """
    text = ltrim("line")
    label = substring_index(text, " ", 1)
    pairs = tokens(substr(text, length(label) + 1))

    def parse_index(pair: Column) -> Column:
        return substring_index(pair, ":", 1).try_cast("int") - 1

    def parse_value(pair: Column) -> Column:
        return substring_index(pair, ":", -1).try_cast("double")

    def is_valid_feature(pair: Column) -> Column:
        return (
            _matches_fully(pair, f"{_SMALL_ID_PATTERN}:{_DECIMAL_PATTERN}")
            & (parse_index(pair) >= 0)
            & is_finite(parse_value(pair))
        )

    indices = transform(pairs, parse_index)
    is_ascending = indices == sort_array(array_distinct(indices))
    is_valid_label = _matches_fully(label, _SMALL_ID_PATTERN) | (
        (label == "?") & lit(allow_unlabelled)
    )
    is_valid = is_valid_label & forall(pairs, is_valid_feature) & is_ascending
    return _select_parsed_columns(
        lines,
        when(is_valid, "ok"),
        label=label.try_cast("int"),
        feature_indices=indices,
        feature_values=transform(pairs, parse_value),
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON review lines.

    A string reviewer ID, a string ASIN and an integer timestamp are required. Other fields become
    null on a type mismatch.
    """

    def extract_field(key: str, type_pattern: str, sql_type: str) -> Column:
        value = col("review")[key]
        return when(
            _matches_fully(schema_of_variant(value), type_pattern),
            value.try_cast(sql_type),
        )

    columns = {
        "reviewer_id": extract_field("reviewerID", "STRING", "string"),
        "asin": extract_field("asin", "STRING", "string"),
        "unix_review_time": extract_field("unixReviewTime", "BIGINT", "bigint"),
        "overall": extract_field("overall", "BIGINT|DOUBLE|DECIMAL.*", "double"),
        "helpful": extract_field("helpful", "ARRAY<(?:BIGINT|VOID)>", "array<int>"),
        "review_text": extract_field("reviewText", "STRING", "string"),
    }
    is_valid = expr(
        "reviewer_id IS NOT NULL AND asin IS NOT NULL AND unix_review_time IS NOT NULL"
    )
    output_columns = {name: col(name) for name in columns}
    output_columns["helpful"] = when(forall("helpful", isnotnull), col("helpful"))
    reviews = _with_json_object(lines, "review", _REVIEW_KEYS)
    return _select_parsed_columns(
        reviews.withColumns(columns), when(is_valid, "ok"), **output_columns
    )


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse Python dict literals that have a string ``asin``. Uses ``ast.literal_eval``, so no code is executed."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with warnings.catch_warnings(action="ignore"):
                products = [_parse_product(line) for line in batch["line"].to_pylist()]
            yield batch.append_column("product", pa.array(products, _PRODUCT_TYPE))

    product_ddl = "struct<asin string, title string, brand string, price double, categories array<array<string>>>"
    parsed_df = lines.select("line_id", "line").mapInArrow(
        parse_batches, f"line_id bigint, line string, product {product_ddl}"
    )
    columns = {name: col("product")[name] for name in _PRODUCT_TYPE.names}
    return _select_parsed_columns(
        parsed_df, when(isnotnull("product"), "ok"), **columns
    )


def _with_json_object(
    lines: DataFrame, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add the values of ``keys`` as a struct of variants; null unless the line is exactly one JSON object.

    Spark ignores trailing content after a complete JSON value. To detect it, each line is wrapped in an
    array followed by a sentinel object, and is accepted only if the sentinel is parsed as the second element.
    """
    sentinel = xxhash64("line").cast("string")
    wrapped_json = concat(
        lit('{"objects":['), "line", lit(f',{{"{keys[0]}":'), sentinel, lit("}]}")
    )
    fields_ddl = ", ".join(f"{key} variant" for key in keys)
    parsed_df = lines.withColumn(
        output_col,
        from_json(
            wrapped_json,
            f"objects array<struct<{fields_ddl}>>, damage string",
            _STRICT_JSON_OPTIONS,
        ),
    )
    record = get(f"{output_col}.objects", 0)
    next_record = get(f"{output_col}.objects", 1)
    is_well_formed = isnull(f"{output_col}.damage") & (
        next_record[keys[0]].try_cast("string") == sentinel
    )
    return parsed_df.withColumn(output_col, when(is_well_formed, record))


def _parse_product(line: str | None) -> dict | None:
    try:
        record = ast.literal_eval(line or "")
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return None
    if not isinstance(record, dict) or not isinstance(record.get("asin"), str):
        return None
    text_fields = {
        key: _parse_text(record.get(key)) for key in ("asin", "title", "brand")
    }
    return text_fields | {
        "price": _parse_number(record.get("price")),
        "categories": _parse_category_paths(record.get("categories")),
    }


def _parse_text(value: object) -> str | None:
    """Return a UTF-8-safe string, or None if the value is not a string.

    Escape sequences can produce surrogates, which UTF-8 cannot encode. Surrogate pairs are combined
    and lone surrogates are replaced.
    """
    if not isinstance(value, str):
        return None
    return (
        value
        if value.isascii()
        else value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    )


def _parse_number(value: object) -> float | None:
    try:
        return float(value) if type(value) in (int, float) else None
    except OverflowError:
        return None


def _parse_category_paths(value: object) -> list[list[str | None]] | None:
    def is_valid_path(path: object) -> bool:
        return isinstance(path, list) and all(
            name is None or isinstance(name, str) for name in path
        )

    if not isinstance(value, list) or not all(map(is_valid_path, value)):
        return None
    return [[_parse_text(name) for name in path] for path in value]


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _select_parsed_columns(
    lines: DataFrame, status: Column, **columns: Column
) -> DataFrame:
    masked_columns = [
        when(col("status") == "ok", value).alias(name)
        for name, value in columns.items()
    ]
    return lines.withColumn("status", status.otherwise("rejected")).select(
        "line_id", "line", "status", *masked_columns
    )
