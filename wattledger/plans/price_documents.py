"""Jobs that import, export and publish the price history in the historian's document format."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import exprs
from wattledger.operators.keyed import broadcast_if_small, match
from wattledger.operators.ordered import number_rows
from wattledger.operators.prices import changes
from wattledger.plans.prices import current_schedule
from wattledger.run import Run
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks import history_documents as documents
from wattledger.sinks.tables import AppendTable
from wattledger.sources.landing import SCHEMAS

# Units with no previous price sort first. Copies of a price are ordered by each name's first entry.
_APPEND_ORDER = ["latest_price IS NOT NULL", "cell_order", "first_entry_id"]


def price_history_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one JSON table document per portfolio, and return the rows read back from them."""
    run = Run(spark, data_dir, settings)
    return documents.decode_rows(export_history(run).rows(run.label))


def publish_price_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new sheet prices to the historian's documents, and store the changed documents.

    The documents are read from `price_documents/portfolio_id=<id>/` in the landing zone.
    """
    run = Run(spark, data_dir, settings)
    return publish_prices(
        run, documents.read_document_parts(run.landed.files("price_documents"))
    )


def import_price_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Import documents in any supported format into one history table, quarantining invalid ones.

    The documents are read as in `publish_price_documents`. Each portfolio's entries are appended
    once, in order, to `imported_price_history`, which other jobs read if it is listed in their
    `stored_inputs`. A document with any error is quarantined in full and can be imported once it
    is fixed. Returns every entry with an `import_state`: its own error, 'held' or 'imported'.
    """
    run = Run(spark, data_dir, settings)
    raw_parts = documents.read_document_parts(run.landed.files("price_documents"))
    parts = run.store("price_import_parts", raw_parts)
    rows = parts.filter("row_pos > 0").withColumnRenamed("json", "row_json")
    decoded = documents.parse_entries(rows, settings.history).drop("row_json")
    entries = run.store("price_import_entries", decoded)

    import_errors = _find_import_errors(parts, entries)
    errors = run.report(
        "price_import_errors", import_errors, "faults in price documents", logging.ERROR
    )
    quarantined = broadcast_if_small(
        errors.selectExpr("portfolio_id", "'held' AS state").distinct()
    )
    run.together(
        lambda run: run.store(
            "price_documents_held", parts.join(quarantined, "portfolio_id", "semi")
        ),
        lambda run: _append_imported_entries(
            run, entries.join(quarantined, "portfolio_id", "anti")
        ),
    )
    return entries.join(quarantined, "portfolio_id", "left").selectExpr(
        "portfolio_id",
        "row_pos",
        *changes.HISTORY_COLUMNS[:-2],
        "date_text",
        *changes.HISTORY_COLUMNS[-2:],
        "coalesce(problem, state, 'imported') AS import_state",
    )


def export_history(run: Run) -> documents.DocumentTable:
    """Store the landed price history as documents."""
    table = documents.DocumentTable(run.output / "price_history_documents")
    rows = documents.encode_rows(run.landed.table("price_history"), ["entry_id"])
    run.write(
        table,
        documents.build_document_lines(documents.build_default_headers(rows), rows),
    )
    return table


def publish_prices(run: Run, document_parts: DataFrame) -> DataFrame:
    """Run the price sync on `document_parts` (portfolio_id, row_pos, json); return all entries.

    For each portfolio with new prices, the full document is written to
    `published_price_documents` with its existing rows unchanged. Other portfolios are skipped.
    The input and the delta are stored first, so a resumed run publishes the same rows even if the
    source documents have since changed.
    """
    parts = run.store(
        "price_document_parts", documents.require_readable(document_parts)
    )
    existing_rows = parts.filter("row_pos > 0").withColumnRenamed("json", "row_json")
    history_format = run.settings.history
    entries = documents.decode_rows(existing_rows, history_format).withColumnRenamed(
        "row_pos", "entry_id"
    )
    new_prices = changes.new_prices(
        current_schedule(run), entries, run.settings.price_tolerance
    )
    delta = run.store("published_price_delta", new_prices)

    headers = broadcast_if_small(_get_changed_headers(parts, delta))
    appended = match(
        documents.encode_rows(delta, _APPEND_ORDER), headers, ["portfolio_id"]
    )
    rows = match(existing_rows, headers, ["portfolio_id"], "left_semi").union(
        appended.selectExpr("portfolio_id", "n_old + row_pos", "row_json")
    )
    table = documents.DocumentTable(run.output / "published_price_documents")
    run.write(table, documents.build_document_lines(headers, rows))
    rows_added = run.figures["published_price_delta"]["row_count"]
    run.record(
        "price_publish",
        rows_added=rows_added,
        total_rows=existing_rows.count() + rows_added,
    )

    rewritten = match(table.rows(run.label), headers, ["portfolio_id"])
    unchanged = match(existing_rows, headers, ["portfolio_id"], "left_anti")
    published = rewritten.selectExpr(
        *existing_rows.columns, "row_pos > n_old AS is_new"
    ).union(unchanged.selectExpr("*", "false"))
    return documents.decode_rows(published, history_format).select(
        "portfolio_id", "row_pos", *changes.HISTORY_COLUMNS, "is_new"
    )


def _find_import_errors(parts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return entries with a `problem`, and portfolios with an unreadable or duplicate document."""
    document_errors = (
        parts.filter("row_pos = 0").groupBy("portfolio_id").agg(*exprs("""CASE
                    WHEN count(json) < count(*) THEN 'unreadable'
                    WHEN count(*) > 1 THEN 'several_documents'
                END AS problem"""))
    )
    entry_errors = entries.select("portfolio_id", "row_pos", "date_text", "problem")
    return entry_errors.unionByName(document_errors, allowMissingColumns=True).filter(
        "problem IS NOT NULL"
    )


def _append_imported_entries(run: Run, entries: DataFrame) -> None:
    table = AppendTable(run.output / "imported_price_history")
    new_entries = table.unstored(entries, "portfolio_id")
    first_id = table.row_count(SCHEMAS["price_history"]) + 1
    numbered = number_rows(
        new_entries, [], ["portfolio_id", "row_pos"], "place"
    ).selectExpr(
        f"place + {first_id} AS entry_id", "portfolio_id", *changes.HISTORY_COLUMNS
    )
    run.write(table, numbered)


def _get_changed_headers(parts: DataFrame, delta: DataFrame) -> DataFrame:
    """Return `columns_json` and the existing row count `n_old` per portfolio with new prices."""
    duplicate_error = "raise_error('Portfolio ' || portfolio_id || ' has more than one price document')"
    headers = parts.groupBy("portfolio_id").agg(
        *exprs(
            "min_by(json, row_pos) AS columns_json",
            f"IF(count_if(row_pos = 0) > 1, {duplicate_error}, max(row_pos)) AS n_old",
        )
    )
    return match(
        delta.select("portfolio_id").distinct(), headers, ["portfolio_id"], "left"
    ).fillna({"columns_json": "{}", "n_old": 0})
