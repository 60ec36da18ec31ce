"""Load the mapping from record fields to tracker columns.

The mapping and the service's field list describe the record schema. Both are configuration tables,
collected to the driver with a size check in order to build a single projection over all records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from wattledger.errors import InputError
from wattledger.functions.sql import exprs, literal
from wattledger.operators.keyed import keep_first_per_key
from wattledger.settings import ClaimRules, FieldFormats, SheetLayout

MAX_CONFIGURATION_ROWS = 5000


@dataclass(frozen=True)
class FieldMapping:
    """Ordered (source field, target title) mapping entries, and field ids keyed by label."""

    entries: tuple[tuple[str, str], ...]
    field_ids: dict[str, str]

    @property
    def source_fields(self) -> list[str]:
        """The distinct mapped labels, including those with no matching field."""
        return list(dict.fromkeys(source for source, _ in self.entries))

    def sources_by_title(
        self, layout: SheetLayout, rules: ClaimRules
    ) -> dict[str, str]:
        """Return the source field for each target title. Later entries override earlier ones.

        A field maps only to its first title unless `rules.use_every_mapping_entry` is set. The task
        name column is excluded because it contains a formula.
        """
        title_to_source, seen_sources = {}, set()
        for source, title in self.entries:
            if rules.use_every_mapping_entry or source not in seen_sources:
                title_to_source[title] = source
            seen_sources.add(source)
        title_to_source.pop(layout.task_name, None)
        return title_to_source


def read_configuration(config_df: DataFrame, description: str) -> list[Row]:
    """Collect a configuration table. Raises `InputError` if it exceeds the row limit."""
    rows = config_df.orderBy(config_df.columns[0]).take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise InputError(f"{description} has more than {MAX_CONFIGURATION_ROWS} rows")
    return rows


def parse_mapping_entries(mapping_df: DataFrame) -> tuple[tuple[str, str], ...]:
    """Return the entries in order. Raises `InputError` if there are none or any contains a null."""
    entries_df = mapping_df.select("entry_no", "source_field", "target_title")
    entries = tuple(
        (row[1], row[2]) for row in read_configuration(entries_df, "The field mapping")
    )
    if not entries:
        raise InputError("The field mapping is missing: it has no entries")
    if any(None in entry for entry in entries):
        raise InputError(
            "An entry of the field mapping lacks its source field or target title"
        )
    return entries


def load_mapping(
    mapping_df: DataFrame, fields_df: DataFrame, formats: FieldFormats
) -> FieldMapping:
    """Load the mapping table as a `FieldMapping`, resolving ids as `build_field_schema` does."""
    entries = parse_mapping_entries(mapping_df)
    source_fields = {source for source, _ in entries}
    field_rows = read_configuration(
        fields_df.select("field_label", "field_id"), "The field list"
    )
    field_ids = {
        label: field_id for label, field_id in field_rows if label in source_fields
    }
    extra_ids = {
        label: key
        for key, label in formats.extra_fields.items()
        if key not in field_ids.values()
    }
    return FieldMapping(entries, extra_ids | field_ids)


def get_first_targets(mapping_df: DataFrame) -> DataFrame:
    """Return the first target title and the entry count for each mapped `field_label`."""
    return mapping_df.groupBy(*exprs("source_field AS field_label")).agg(
        *exprs(
            "min_by(target_title, entry_no) AS target_title",
            "count(*) AS mapping_count",
        )
    )


def build_field_schema(
    fields_df: DataFrame, mapping_df: DataFrame, formats: FieldFormats
) -> DataFrame:
    """Return the mapped fields, plus any `formats.extra_fields` whose id and label are unused."""
    extra_fields_df = fields_df.sparkSession.sql(
        f"""SELECT explode(CAST({literal(formats.extra_fields)} AS map<string, string>))
            AS (field_id, field_label), true AS is_extra"""
    )
    candidates_df = (
        fields_df.selectExpr("field_id", "field_label", "false AS is_extra")
        .union(extra_fields_df)
        .join(get_first_targets(mapping_df), "field_label", "left")
        .filter("is_extra OR mapping_count IS NOT NULL")
    )
    deduped_df = keep_first_per_key(
        keep_first_per_key(candidates_df, ["field_label"], "is_extra"),
        ["field_id"],
        "is_extra",
    )
    return deduped_df.selectExpr(
        "field_id",
        "field_label",
        "IF(contains(field_label, 'Longitude'), 'coordinate', 'standard') AS field_kind",
        "target_title",
        "coalesce(mapping_count, 0) AS mapping_count",
    )
