"""Read and parse the extract, a JSON Lines file of articles that is joined into the report."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    map_entries,
    map_keys,
    monotonically_increasing_id,
    nullif,
    posexplode,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from wiredesk.errors import BadInputError
from wiredesk.functions.json_text import json_member_types, json_members
from wiredesk.functions.values import quoted_col
from wiredesk.operators.merge import SUFFIXES, require_unique_names
from wiredesk.operators.reuse import (
    checkpoint_reliably,
    stored,
    with_column_evaluated_once,
)
from wiredesk.schemas import ARTICLE_COLUMNS
from wiredesk.sources import storage


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a JSON Lines file as `line_no` (increasing but not consecutive) and `line_text`."""
    storage.require_exists(spark, location, "extract")
    return spark.read.text(location).select(
        (monotonically_increasing_id() + 1).alias("line_no"),
        col("value").alias("line_text"),
    )


def parse_extract(lines: DataFrame) -> DataFrame:
    """Parse the extract into one string column per distinct key, in order of first appearance.

    Non-string values are serialized as compact JSON so they reach the report unaltered. Blank lines
    are skipped. Any other line that is not a JSON object raises `BadInputError`.
    """
    parsed = _parse_json_lines(lines)
    names = _collect_key_names(parsed)
    require_unique_names(
        map(str.lower, names), "the extract's keys collide in lower case"
    )
    return parsed.select(*(col("members")[name].alias(name) for name in names))


def parse_typed_extract(lines: DataFrame) -> DataFrame:
    """Run `parse_extract` and cast to the numeric and boolean types `describe_extract` infers.

    An integer column stays a string if any value overflows 64 bits, to avoid data loss.
    """
    df = parse_extract(lines)
    typed_fields = describe_extract(lines).where(
        col("field_type").isin("bigint", "double", "boolean")
    )
    types = dict(typed_fields.select("field_name", "field_type").collect())
    casts = {
        name: quoted_col(name).try_cast(types.get(name, "string"))
        for name in df.columns
    }
    if not types:
        return df
    can_cast = df.agg(
        *((count(casts[n]) == count(quoted_col(n))).alias(n) for n in types)
    ).first()
    return df.withColumns({name: casts[name] for name in types if can_cast[name]})


def extract_cells(lines: DataFrame, num_rows: int) -> DataFrame:
    """Unpivot the first lines to `row_no`, `column_name`, `cell_text`, with keys from all lines."""
    parsed = _parse_json_lines(lines)
    _raise_if_malformed_line(
        parsed.where(col("members").isNull()).agg(F.min("line_no")).first()[0]
    )
    keys = parsed.select(explode(map_keys("members")).alias("column_name")).distinct()
    row_no = row_number().over(Window.orderBy("line_no")).alias("row_no")
    first_rows = checkpoint_reliably(
        parsed.orderBy("line_no").limit(num_rows).select(row_no, "members")
    )
    cells = first_rows.select(
        "row_no", explode("members").alias("column_name", "cell_text")
    )
    grid = keys.withColumn("row_no", explode(sequence(lit(1), lit(first_rows.count()))))
    return grid.join(cells, ["row_no", "column_name"], "left")


def extract_articles(lines: DataFrame) -> DataFrame:
    """Return `line_no` and article fields for each JSON object line. Keys are case-insensitive."""
    return (
        _select_article_fields(lines)
        .where("is_object")
        .select("line_no", *ARTICLE_COLUMNS)
    )


def extract_articles_strict(lines: DataFrame) -> DataFrame:
    """Return each line's article fields, matching keys case-insensitively and ignoring other keys.

    Blank lines are skipped. Raises `BadInputError` if any other line is not a JSON object, or if no
    line has a `url` key.
    """
    parsed = stored(_select_article_fields(_drop_blank_lines(lines)), "extract")
    malformed_line_no, has_url = parsed.agg(
        F.min(when(~col("is_object"), col("line_no"))), bool_or("has_url")
    ).first()
    _raise_if_malformed_line(malformed_line_no)
    if not has_url:
        raise BadInputError("the extract has no url column")
    return parsed.select(*ARTICLE_COLUMNS)


def describe_extract(lines: DataFrame) -> DataFrame:
    """Profile each key: its inferred type, occurrence and null counts, and report column name.

    The inferred type is the type shared by all non-null values, `double` for a mix of integers and
    floats, and otherwise `string`. Lines that are not JSON objects are skipped.
    """
    members = lines.select(inline(json_member_types(col("line_text"))))
    value_type = col("value_type")
    types = col("types")
    fields = (
        members.groupBy("field_name", "value_type")
        .count()
        .groupBy("field_name")
        .agg(
            collect_set(nullif(value_type, lit("null"))).alias("types"),
            F.sum("count").alias("lines_present"),
            F.sum(when(value_type == "null", col("count")).otherwise(0)).alias(
                "null_values"
            ),
        )
    )
    observed_types = array_join(array_sort(types), " ")
    field_type = (
        when(observed_types == "integer", "bigint")
        .when(observed_types.isin("float", "float integer"), "double")
        .when(observed_types.isin("boolean", "array", "object"), observed_types)
        .otherwise("string")
    )
    lower_name = lower("field_name")
    is_shared = lower_name.isin(*ARTICLE_COLUMNS) & (lower_name != "url")
    report_name = when(is_shared, concat(lower_name, lit(SUFFIXES[0]))).otherwise(
        lower_name
    )
    return fields.select(
        "field_name",
        field_type.alias("field_type"),
        "lines_present",
        "null_values",
        report_name.alias("report_name"),
    )


def _collect_key_names(parsed: DataFrame) -> list[str]:
    """Collect distinct keys in first-seen order. A null key marks a malformed line and raises."""
    keys = coalesce(map_keys("members"), array(lit(None).cast("string")))
    key_rows = (
        parsed.select("line_no", posexplode(keys).alias("place", "key"))
        .groupBy("key", "place")
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("key")
        .agg(F.min(struct("line_no", "place")).alias("first"))
        .orderBy(col("key").isNotNull(), "first")
        .collect()
    )
    if key_rows and key_rows[0].key is None:
        _raise_if_malformed_line(key_rows[0].first.line_no)
    return [row.key for row in key_rows]


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~col("line_text").rlike(r"\A\s*+\z"))


@cache
def _members() -> Column:
    return json_members(col("line_text"))


def _parse_json_lines(lines: DataFrame) -> DataFrame:
    return checkpoint_reliably(
        _drop_blank_lines(lines).select("line_no", _members().alias("members"))
    )


def _select_article_fields(lines: DataFrame) -> DataFrame:
    parsed = with_column_evaluated_once(lines, "members", map_entries(_members()))

    def get_member(name: str) -> Column:
        matches = F.filter("members", lambda entry: lower(entry["key"]) == name)
        return try_element_at(matches, lit(-1))

    return parsed.select(
        "line_no",
        col("members").isNotNull().alias("is_object"),
        get_member("url").isNotNull().alias("has_url"),
        *(get_member(name)["value"].alias(name) for name in ARTICLE_COLUMNS),
    )


def _raise_if_malformed_line(line_no: int | None) -> None:
    if line_no is not None:
        raise BadInputError(f"line {line_no} of the extract is not a JSON object")
