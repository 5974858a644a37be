"""Parallel CSV reader that supports line breaks inside quoted fields.

Spark's reader must assign a multiline CSV file to a single task, because a split cannot tell whether it starts inside
quotes. This module reads the file as plain lines instead. Each line is a transition from its starting quote state
(inside or outside) to its ending state, and transitions compose. A prefix scan, first within blocks of lines and then
across blocks, therefore identifies the lines that form multiline records. Only those lines are shuffled.

As in Python's ``csv``, a quote opens only at the start of a field, and a record ends at LF, CR or CRLF.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from obsync.functions.csv_fields import (
    ends_in_quotes,
    split_fields,
    split_records,
    unquote,
)
from obsync.operators.bloom import might_be_among
from obsync.operators.keyed import lookup_join
from obsync.sinks.files import NO_CHECKSUM_FILES
from obsync.sinks.scratch import materialise, materialise_with_metric
from obsync.sources.inbox import LINE_KEY, add_line_numbers

BLOCK_LINES = 1_000_000

_BLOCK_KEY = ["file_name", "block"]


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field, for example because it was truncated."""


def read_csv_records(
    spark: SparkSession, path: str, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Read a CSV file or folder as one row per record, with ``file_name``, starting ``line_no`` and ``fields``.

    ``is_header`` flags the record at the start of each file. Byte order marks are stripped and empty lines are skipped.
    """
    text_df = spark.read.options(**NO_CHECKSUM_FILES, lineSep="\n").text(path)
    # Use the full path, because files in different folders may share a name.
    raw_lines = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    lines = add_line_numbers(raw_lines.toDF("file_name", "split", "line_text"))
    without_bom = when(
        col("line_no") == 1, regexp_replace("line_text", r"\A\x{FEFF}", "")
    )
    lines = lines.withColumn("line_text", without_bom.otherwise(col("line_text")))
    merged_lines = _merge_span_lines(lines, _find_multiline_spans(lines, block_lines))
    records = merged_lines.select(
        *LINE_KEY, posexplode(split_records(col("line_text")))
    ).filter("col != ''")
    fields = transform(split_fields(col("col")), unquote).alias("fields")
    return records.select(
        *LINE_KEY, expr("line_no = 1 AND pos = 0 AS is_header"), fields
    )


def _find_multiline_spans(lines: DataFrame, block_lines: int) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` (null if unclosed) of each span with quoted line breaks."""
    text = col("line_text")
    end_states = {
        "from_outside": ends_in_quotes(text, False),
        "from_inside": ends_in_quotes(text, True),
    }
    # Lines without quotes cannot change the quote state.
    transitions = lines.filter(text.contains('"')).withColumns(
        {**end_states, "block": expr(f"line_no div {block_lines}")}
    )
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("block")
    transitions = materialise(
        transitions.drop("line_text").withColumns(
            _compose_quote_transitions(block_window)
        )
    )

    blocks = transitions.groupBy(_BLOCK_KEY).agg(
        *[max_by(name, "line_no").alias(name) for name in end_states]
    )
    starts_inside = lag("from_outside", 1, False).over(file_window)
    block_states = blocks.withColumns(
        _compose_quote_transitions(file_window)
    ).withColumn("starts_inside", starts_inside)
    line_states = lookup_join(
        transitions,
        block_states.select(*_BLOCK_KEY, "starts_inside"),
        _BLOCK_KEY,
        "inner",
    )
    line_states = line_states.withColumn(
        "is_inside", expr("if(starts_inside, from_inside, from_outside)")
    )
    was_inside = coalesce(lag("is_inside").over(block_window), "starts_inside")
    boundaries = line_states.withColumn("was_inside", was_inside).filter(
        "is_inside != was_inside"
    )
    next_boundary = lead("line_no").over(block_window).alias("next_turn")
    boundaries = materialise(
        boundaries.select(*_BLOCK_KEY, "line_no", "is_inside", next_boundary)
    )

    first_boundaries = boundaries.groupBy(_BLOCK_KEY).agg(
        F.min("line_no").alias("first_turn")
    )
    lookahead = first_boundaries.select(
        *_BLOCK_KEY, lead("first_turn").over(file_window).alias("turn_beyond")
    )
    spans = lookup_join(boundaries.filter("is_inside"), lookahead, _BLOCK_KEY, "inner")
    return spans.selectExpr(
        "file_name",
        "line_no AS first_line",
        "coalesce(next_turn, turn_beyond) AS last_line",
    )


def _compose_quote_transitions(window: WindowSpec) -> dict[str, Column]:
    """Compose the quote state transitions up to each row. A row either sets, toggles or preserves the state.

    The result is the most recently set state, or the initial state if none was set, with all later toggles applied.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    toggle_count = count_if(outside & ~inside).over(window)
    # Toggles before the state was set are counted both here and below, so they cancel out modulo 2.
    base_state = last(
        when(outside == inside, outside.cast("int") + toggle_count), ignorenulls=True
    ).over(window)
    return {
        name: (coalesce(base_state, lit(initial_state)) + toggle_count) % 2 == 1
        for initial_state, name in enumerate(["from_outside", "from_inside"])
    }


def _merge_span_lines(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Concatenate the lines of each span into one row, leaving other lines unchanged."""
    spans, line_count = materialise_with_metric(
        spans, expr("sum(coalesce(last_line, first_line) - first_line + 1)")
    )
    if not line_count:
        return lines
    if unclosed := spans.filter("last_line IS NULL").first():
        raise UnclosedQuoteError(
            f"the quotes that open on line {unclosed.first_line} of {unclosed.file_name} never close"
        )
    span_lines = spans.select(
        "file_name",
        "first_line",
        explode(sequence("first_line", "last_line")).alias("line_no"),
    )
    may_be_in_span = might_be_among(span_lines.select(LINE_KEY), line_count, LINE_KEY)
    candidates = lines.filter(may_be_in_span).join(span_lines, LINE_KEY, "left")
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged = candidates.groupBy("file_name", coalesce("first_line", "line_no")).agg(
        array_join(sorted_lines, "\n")
    )
    return lines.filter(~may_be_in_span).union(merged)
