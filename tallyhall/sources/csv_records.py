"""Parse CSV text into numbered records, for files of any size.

Both parsers return the same schema: the ``FILE_COLUMNS``, the file's trimmed ``headers``, a
header-to-index map in ``places``, and ``record_no``, ``record`` and ``fields``. Record 0 is the
header line, so every file has at least one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tallyhall.functions import csv_text
from tallyhall.functions.text import WHITE_SPACE
from tallyhall.operators.columns import add_optimizer_barrier
from tallyhall.operators.joins import lookup
from tallyhall.operators.sizes import ensure_parallelism
from tallyhall.sources.scratch import materialize

FILE_COLUMNS = ("file_id", "file_name", "export_kind")

# Records with more fields than the file has headers are rejected; shorter ones are accepted.
IS_ACCEPTED = "(record_no > 0 AND size(fields) <= size(headers))"
IS_REJECTED = "(record_no > 0 AND size(fields) > size(headers))"

_PER_FILE_COLUMNS = (*FILE_COLUMNS, "headers", "places")
_RECORDS_PER_BLOCK = 256

# A line or split can start either outside or inside a quoted field.
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}


def parse_whole_files(files: DataFrame) -> DataFrame:
    """Parse files that each fit in a single ``csv_text`` value, without joins or sorts.

    Records are chunked into blocks so that a large file can be processed by multiple tasks.
    """
    block_size = _RECORDS_PER_BLOCK
    file_records = files.select(
        *FILE_COLUMNS, csv_text.split_records("csv_text").alias("records")
    )
    with_headers = _with_headers(file_records.withColumn("record", F.get("records", 0)))
    blocks = with_headers.selectExpr(
        *_PER_FILE_COLUMNS,
        f"""posexplode(transform(sequence(1, greatest(size(records), 1), {block_size}),
                                 start -> slice(records, start, {block_size}))) AS (block_no, block)""",
    )
    records = (
        ensure_parallelism(blocks, "file_id", "block_no")
        .selectExpr("*", "posexplode_outer(block) AS (place, record)")
        .withColumn(
            "record_no", F.expr(f"block_no * {block_size}L + coalesce(place, 0)")
        )
    )
    return _with_fields(records)


def parse_file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse files of any size from their lines: ``file_id``, ``split``, ``line_no`` and ``line``.

    Whether a split starts inside a quoted field depends on the preceding splits. Each is scanned
    under both assumptions, then a pass over one summary row per split resolves the actual state.
    """
    lines = materialize(_scan_both_quote_states(_mark_last_quotes(lines)))
    split_starts = materialize(_resolve_split_starts(lines))
    records = _assemble_records(
        lookup(lines, split_starts, ["file_id", "split"], spread_by=["line_no"])
    )

    header_rows = files.join(records.filter("record_no = 0"), "file_id", "left").fillna(
        0, ["record_no"]
    )
    header_rows = materialize(_with_headers(header_rows))
    data_rows = lookup(
        records.filter("record_no > 0"),
        header_rows.select(*_PER_FILE_COLUMNS),
        ["file_id"],
        spread_by=["record_no"],
        keys_like=lines,
    )
    return _with_fields(header_rows).union(_with_fields(data_rows))


def _with_headers(header_rows: DataFrame) -> DataFrame:
    trim_sql = f"btrim({csv_text.unquote('field')}, '{WHITE_SPACE}')"
    parsed = header_rows.withColumn(
        "headers", csv_text.split_fields("record")
    ).withColumn(
        "headers", F.expr(f"coalesce(transform(headers, field -> {trim_sql}), array())")
    )
    index_entry_sql = (
        "header -> struct(header, int(array_position(headers, header)) - 1)"
    )
    return add_optimizer_barrier(parsed, ["headers"]).selectExpr(
        "*",
        f"map_from_entries(transform(array_distinct(headers), {index_entry_sql})) AS places",
    )


def _with_fields(records: DataFrame) -> DataFrame:
    fields = csv_text.split_fields("record").alias("fields")
    parsed = records.select(*_PER_FILE_COLUMNS, "record_no", "record", fields)
    return add_optimizer_barrier(parsed, ["fields"])


def _mark_last_quotes(lines: DataFrame) -> DataFrame:
    """Add ``may_stay_open``: whether a quoted field can continue past the end of the line.

    It is false for the line with a file's last quote, since no later quote could close the field.
    """
    position = F.struct("split", "line_no")
    lines_with_quotes = lines.filter(F.col("line").contains('"'))
    last_quotes = materialize(
        lines_with_quotes.groupBy("file_id").agg(F.max(position).alias("last_quote"))
    )
    joined = lookup(lines, last_quotes, ["file_id"], spread_by=["split"])
    may_stay_open = ~position.eqNullSafe(F.col("last_quote"))
    return joined.select(*lines.columns, may_stay_open.alias("may_stay_open"))


def _scan_both_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's quote states and running counts of records started in its split."""
    split_window = Window.partitionBy("file_id", "split").orderBy("line_no")
    end_states = {
        f"ends_quoted_{state}": csv_text.ends_in_quotes("line", starts_in_quotes=quoted)
        & F.col("may_stay_open")
        for state, quoted in _INITIAL_QUOTE_STATES.items()
    }
    has_text = ~csv_text.is_blank("line")
    record_counts = {
        f"records_{state}": F.count_if(has_text & ~F.col(f"quoted_{state}")).over(
            split_window
        )
        for state in _INITIAL_QUOTE_STATES
    }
    return _propagate_quote_state(
        lines.withColumns(end_states), split_window
    ).withColumns(record_counts)


def _propagate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Propagate the quote state across consecutive text segments, for both initial states.

    ``ends_quoted_*`` is a segment's end state given its own start state. The output says whether
    it starts (``quoted_*``) and ends (``left_quoted_*``) in quotes given the start state of the
    first segment. A segment either preserves the state, toggles it, or sets it unconditionally.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flip_count = F.count_if(
        F.expr("ends_quoted_outside AND NOT ends_quoted_inside")
    ).over(running_window)
    set_state_sql = "if(ends_quoted_outside = ends_quoted_inside, ends_quoted_inside != flipped, NULL)"
    segments = segments.withColumn("flipped", flip_count % 2 == 1)
    segments = segments.withColumn(
        "last_set", F.last(F.expr(set_state_sql), ignorenulls=True).over(running_window)
    )
    for state, quoted in _INITIAL_QUOTE_STATES.items():
        end_state = F.coalesce("last_set", F.lit(quoted)) != F.col("flipped")
        segments = segments.withColumns(
            {
                f"left_quoted_{state}": end_state,
                f"quoted_{state}": F.lag(end_state, 1, quoted).over(window),
            }
        )
    return segments.drop(
        "flipped", "last_set", "ends_quoted_outside", "ends_quoted_inside"
    )


def _resolve_split_starts(lines: DataFrame) -> DataFrame:
    """Return each split's ``starts_quoted`` flag and the number of records started before it."""
    summaries = lines.groupBy("file_id", "split").agg(
        *(
            F.expr(f"max_by(left_quoted_{s}, line_no) AS ends_quoted_{s}")
            for s in _INITIAL_QUOTE_STATES
        ),
        *(F.expr(f"max(records_{s}) AS records_{s}") for s in _INITIAL_QUOTE_STATES),
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    record_count = F.expr(_select_by_quote_state("records"))
    record_offset = F.sum(record_count).over(file_window) - record_count
    return (
        _propagate_quote_state(summaries, file_window)
        .withColumnRenamed("quoted_outside", "starts_quoted")
        .select(
            "file_id", "split", "starts_quoted", record_offset.alias("records_before")
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into numbered records. Only multiline records require an aggregation."""
    numbered = lines.selectExpr(
        "*",
        f"records_before + {_select_by_quote_state('records')} - 1 AS record_no",
        f"{_select_by_quote_state('quoted')} OR {_select_by_quote_state('left_quoted')} AS is_fragment",
    )
    single_line = numbered.filter(~F.col("is_fragment") & ~csv_text.is_blank("line"))
    multiline = (
        numbered.filter("is_fragment")
        .groupBy("file_id", "record_no")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(split, line_no, line))) AS fragments"
            )
        )
        .select(
            "file_id", "record_no", F.array_join("fragments.line", "\n").alias("line")
        )
    )
    record = csv_text.strip_line_ending("line").alias("record")
    return multiline.union(single_line.select(multiline.columns)).select(
        "file_id", "record_no", record
    )


def _select_by_quote_state(prefix: str) -> str:
    """Build SQL that selects the column variant matching the split's resolved start state."""
    return f"if(starts_quoted, {prefix}_inside, {prefix}_outside)"
