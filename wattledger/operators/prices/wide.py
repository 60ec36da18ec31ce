"""Pivot price sheets into one wide table that matches the source sheet layout."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.errors import InputError
from wattledger.functions.sql import with_columns_evaluated_once
from wattledger.sources.sheets import explode_sheet_rows

# Spark cannot plan a query over a much wider table.
MAX_TITLES = 10_000

_ROW_COLUMNS = ("portfolio_id", "row_id", "row_pos")
_OTHER_CELLS_COLUMN = "other_cells"
# A column's pivot key is its normalized date or, if it has none, its exact title with a prefix.
_DATE_PREFIX, _TITLE_MARK = "price_from_", ":"


def pivot_sheets(dated_sheets: DataFrame) -> DataFrame:
    """Pivot all sheets to one row per sheet row and one column of raw values per exact title.

    Date titles in any format become names like `price_from_2025_01_15`, suffixed with `__2` and so
    on if a date repeats within a sheet. Other titles are normalized ('Plant Code' becomes
    `plant_code`) and kept as the column comment. Colliding names each get a hash suffix.
    Cells whose column is not listed in the sheet are stored in `other_cells` as a JSON object.

    Raises `InputError` if the sheets have more than `MAX_TITLES` distinct titles.
    """
    keyed_sheets = _with_pivot_keys(dated_sheets)
    key_rows = (
        keyed_sheets.selectExpr("explode(keys) AS key")
        .distinct()
        .orderBy("key")
        .take(MAX_TITLES + 1)
    )
    if len(key_rows) > MAX_TITLES:
        raise InputError(
            f"The price sheets have more than {MAX_TITLES} different titles"
        )

    def build_cell_map(condition: str, key_expr: str) -> str:
        return f"""map_from_entries(transform(
            filter(cells, cell -> cell.raw_value IS NOT NULL AND {condition}),
            cell -> struct({key_expr}, cell.raw_value)))"""

    column_position = "int(array_position(column_ids, cell.column_id))"
    rows = with_columns_evaluated_once(
        explode_sheet_rows(keyed_sheets),
        listed=build_cell_map(f"{column_position} > 0", f"keys[{column_position} - 1]"),
        unlisted=build_cell_map(
            f"coalesce({column_position}, 0) = 0", "concat('Column_', cell.column_id)"
        ),
    )
    pivot_columns = (
        F.col("listed")[key].alias(
            name, metadata={"comment": key.removeprefix(_TITLE_MARK)}
        )
        for key, name in _build_column_names([row.key for row in key_rows]).items()
    )
    other_cells = F.expr("nullif(to_json(unlisted), '{}')").alias(_OTHER_CELLS_COLUMN)
    return rows.select(*_ROW_COLUMNS, *pivot_columns, other_cells)


def _with_pivot_keys(dated_sheets: DataFrame) -> DataFrame:
    base_keys_expr = f"""transform(sheet_columns, (listed, i) -> coalesce(
        concat('{_DATE_PREFIX}', date_format(column_dates[i], 'yyyy_MM_dd')),
        concat('{_TITLE_MARK}', listed.title)))"""
    unique_keys_expr = """transform(stems, (stem, i) -> IF(
        array_position(stems, stem) = i + 1,
        stem,
        concat(stem, '__', size(filter(slice(stems, 1, i + 1), other -> other = stem)))))"""
    base_keys_df = with_columns_evaluated_once(
        dated_sheets, stems=base_keys_expr, column_ids="sheet_columns.column_id"
    )
    return with_columns_evaluated_once(base_keys_df, keys=unique_keys_expr)


def _build_column_names(keys: Sequence[str]) -> dict[str, str]:
    normalized_names = {
        key: _normalize_title(key) for key in keys if key.startswith(_TITLE_MARK)
    }
    name_counts = Counter(
        [*keys, *normalized_names.values(), *_ROW_COLUMNS, _OTHER_CELLS_COLUMN]
    )
    for key, name in normalized_names.items():
        if name_counts[name] > 1:
            normalized_names[key] = (
                f"{name}__{hashlib.sha256(key.encode()).hexdigest()[:8]}"
            )
    return {key: normalized_names.get(key, key) for key in keys}


def _normalize_title(title: str) -> str:
    name = "_".join(re.findall(r"[^\W_]+", title.casefold())) or "untitled"
    return f"title_{name}" if name[0].isdigit() else name
