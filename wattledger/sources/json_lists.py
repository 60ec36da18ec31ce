"""Parallel reading of a large array in a JSON document, regardless of the document's formatting.

The text reader splits a file at every `{`, so any block can be read independently. Whether a brace
opens an array element, opens a nested object, or is inside a string depends on all preceding text.
Each fragment is therefore reduced to a parser state transition: whether it toggles between inside
and outside a string, and its change in depth in either case. A prefix scan, first within each block
of the file and then across blocks, gives the parser state at every fragment.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattledger.folders import Location
from wattledger.functions.sql import with_columns_evaluated_once, exprs, literal
from wattledger.operators.keyed import broadcast_if_small
from wattledger.operators.ordered import PRECEDING_ROWS_FRAME, with_running_sums
from wattledger.session import checkpoint
from wattledger.sources.json_text import with_parsed_object
from wattledger.sources.small_files import many_files_per_task

# A brace is prepended to every fragment, including a file's first, which had none. A document
# therefore starts and ends at depth 1, and the elements of its arrays open at depth 3.
_OUTSIDE, _IN_LIST = 1, 3

# Quote pairs with no structural character inside cancel out, so one match usually spans an element.
_NON_STRUCTURAL_PATTERN = literal(r'(?:"[^"\[\]}\\]*+"|[^"\[\]}\\]++|\\.?)++')
_STRING_PATTERN = literal(r'"[^"]*"?')
_TRAILING_COMMA_PATTERN = literal(r"\}[ \t\r\n]*,[ \t\r\n]*\z")
_ARRAY_END_PATTERN = literal(r"(?<=\})(?=\s*\])")
_COMPRESSED_SUFFIX_PATTERN = literal(r"\.(gz|bz2|zst|lz4|snappy|deflate)\z")


class SplitDocuments(NamedTuple):
    """The split result. Both DataFrames have the partition columns and `file`, a hash of the path.

    `elements` has the 1-based `position` and raw `json` of each object extracted from an array.
    `remainders` has each file's `document` without those objects, or null if it was found to be
    malformed. A remainder still has to be parsed, and contains whatever could not be extracted.
    """

    elements: DataFrame
    remainders: DataFrame


def split_json_arrays(
    folder: Location, partition_columns: str, array_field: str
) -> SplitDocuments:
    """Extract the objects from the top-level array `array_field` of every file under `folder`."""
    reader = folder.spark.read.schema(f"value string, {partition_columns}")
    with many_files_per_task(folder.spark):
        raw_df = reader.text(folder.pattern, lineSep="{")
        fragments_df = checkpoint(_scan_within_blocks(raw_df))
    keys = [*raw_df.columns[1:], "file"]
    blocks_df = broadcast_if_small(_compute_block_states(fragments_df, keys))
    chunks_df = checkpoint(
        _with_element_json(
            _split_into_chunks(fragments_df.join(blocks_df, [*keys, "block"]), keys)
        )
    )

    flagged_df = chunks_df.join(
        broadcast_if_small(_find_array_bounds(chunks_df, array_field)), "file", "left"
    )
    flagged_df = flagged_df.selectExpr(
        "*", "(chunk > opening AND chunk <= closing) IS TRUE AS is_element"
    )
    elements_df = flagged_df.filter("is_element AND is_object").selectExpr(
        *keys, "chunk - opening AS position", "json"
    )
    remainder_chunks_df = flagged_df.filter(
        "NOT (is_element AND is_object AND is_followed)"
    ).selectExpr(
        *keys,
        "chunk",
        "IF(is_element, substr(text, length(json) + 1), text) AS text",
        "is_object OR NOT is_element AS is_sound",
    )
    concat_expr = "array_join(sort_array(collect_list(struct(chunk, text))).text, '')"
    remainders_df = (
        remainder_chunks_df.unionByName(
            blocks_df.select(*keys, "is_sound"), allowMissingColumns=True
        )
        .groupBy(keys)
        .agg(
            *exprs(
                f"IF(bool_and(is_sound), substr({concat_expr}, 2), NULL) AS document"
            )
        )
    )
    return SplitDocuments(elements_df, remainders_df)


def _scan_within_blocks(raw_df: DataFrame) -> DataFrame:
    """Compute each fragment's state transition and the prefix sums (`*_before`) within its block.

    `step_0` is the change in depth if the block starts outside a string, and `step_1` if inside.
    """

    def depth_delta(tokens_expr: str) -> str:
        brackets_expr = f"regexp_replace({tokens_expr}, {_STRING_PATTERN}, '')"
        return f"length({brackets_expr}) - 2 * length(translate({brackets_expr}, '[{{', ''))"

    def prefix_sum(column: str) -> str:
        window_spec = f"PARTITION BY file, block ORDER BY seat {PRECEDING_ROWS_FRAME}"
        return f"nvl(sum({column}) OVER ({window_spec}), 0) AS {column}_before"

    fragments_df = raw_df.selectExpr(
        "* EXCEPT (value)",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS block",
        f"IF(_metadata.file_name RLIKE {_COMPRESSED_SUFFIX_PATTERN}, NULL, _metadata.file_size) AS file_size",
        "monotonically_increasing_id() AS seat",
        "'{' || value AS text",
    )
    tokens_expr = f"""'{{' || replace(regexp_replace(text, {_NON_STRUCTURAL_PATTERN}, ''), '""')"""
    delta_outside = depth_delta("marks")
    delta_inside = depth_delta("""'"' || marks""")
    return (
        with_columns_evaluated_once(fragments_df, marks=tokens_expr)
        .selectExpr("*", """length(marks) - length(replace(marks, '"')) AS quotes""")
        .selectExpr("*", prefix_sum("quotes"))
        .selectExpr(
            "* EXCEPT (marks)",
            *(
                f"IF(quotes_before % 2 = {parity}, {delta_outside}, {delta_inside}) AS step_{parity}"
                for parity in (0, 1)
            ),
        )
        .selectExpr("*", prefix_sum("step_0"), prefix_sum("step_1"))
    )


def _compute_block_states(fragments_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each block's start state (`in_string`, `depth`) and file validity (`is_sound`)."""
    preceding_window = f"OVER (PARTITION BY file ORDER BY block {PRECEDING_ROWS_FRAME})"
    file_window = "OVER (PARTITION BY file)"
    return (
        fragments_df.groupBy(*keys, "block", "file_size")
        .agg(
            *exprs(
                *(
                    f"sum({column}) AS {column}"
                    for column in ("quotes", "step_0", "step_1")
                )
            ),
            *exprs("sum(octet_length(text)) AS n_bytes"),
        )
        .selectExpr("*", f"nvl(sum(quotes) {preceding_window}, 0) % 2 = 1 AS in_string")
        .selectExpr("*", "IF(in_string, step_1, step_0) AS step")
        .selectExpr(
            *keys,
            "block",
            "in_string",
            f"nvl(sum(step) {preceding_window}, 0) AS depth",
            # A `{` at the end of a file yields no fragment, so only the byte count detects it.
            f"""sum(quotes) {file_window} % 2 = 0 AND sum(step) {file_window} = {_OUTSIDE}
                AND NOT sum(n_bytes) {file_window} <=> file_size AS is_sound""",
        )
    )


def _split_into_chunks(fragments_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge valid files' fragments into chunks, split where an object opens at element depth."""
    flagged_df = fragments_df.filter("is_sound").selectExpr(
        *keys,
        "block",
        "seat",
        "text",
        f"""quotes_before % 2 = int(in_string)
            AND depth + IF(in_string, step_1_before, step_0_before) = {_IN_LIST} AS opens""",
        "quotes % 2 = 0 AND IF(in_string, step_1, step_0) = 0 AS is_level",
    )
    numbered_df = with_running_sums(
        flagged_df, ["file"], "seat", "block", chunk="int(opens)"
    )
    concat_expr = "array_join(sort_array(collect_list(struct(block, seat, text))).text, '') AS text"
    merged_df = (
        numbered_df.filter("NOT (opens AND is_level)")
        .groupBy(*keys, "chunk")
        .agg(*exprs(concat_expr))
    )
    return (
        numbered_df.filter("opens AND is_level")
        .select(merged_df.columns)
        .union(merged_df)
    )


def _with_element_json(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's candidate element as `json`, and whether a comma follows it."""
    parts_expr = f"split(text, {_ARRAY_END_PATTERN})"
    prefixes_expr = f"""transform(slice({parts_expr}, 2, size({parts_expr})),
        (rest, n) -> array_join(slice({parts_expr}, 1, n + 1), ''))"""
    last_element_expr = f"get(filter({prefixes_expr}, prefix -> json_object_keys(prefix) IS NOT NULL), 0)"
    candidates_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            chunks_df, is_followed=f"text RLIKE {_TRAILING_COMMA_PATTERN}"
        ),
        json=rf"IF(is_followed, trim(TRAILING ', \t\r\n' FROM text), {last_element_expr})",
    )
    parsed_df = with_parsed_object(candidates_df, "json", "struct<_: string>", "body")
    return parsed_df.selectExpr("* EXCEPT (body)", "body IS NOT NULL AS is_object")


def _find_array_bounds(chunks_df: DataFrame, array_field: str) -> DataFrame:
    """Find the chunks that contain the array's `opening` and `closing` brackets in each file."""
    array_start_pattern = literal(rf'[{{,]\s*"{re.escape(array_field)}"\s*:\s*\[\s*\z')
    opening_expr = f"min(IF(text RLIKE {array_start_pattern}, chunk, NULL)) OVER (PARTITION BY file) AS opening"
    return (
        chunks_df.filter("NOT is_followed")
        .selectExpr("file", "chunk", opening_expr)
        .filter("chunk > opening")
        .groupBy("file", "opening")
        .agg(*exprs("min(chunk) AS closing"))
    )
