import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from wattledger.errors import InputError
from wattledger.plans.telemetry import load_tag_lists
from wattledger.sources.files import read_field_mapping
from wattledger.sources.json_text import with_parsed_object
from wattledger.sources.landing import LandingZone


def test_parses_only_a_single_well_formed_json_object(spark):
    valid = ['{"a": 1}', ' {"a": {"b": [1]}}\n', "{}"]
    # Synthetic test data, intentionally malformed.
    malformed = [
        '{"a": 1',
        '{"a": [',
        '{"a": 1}}',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{},"b":2',
    ]
    malformed += [
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "null",
        "12",
        '""',
        "",
        None,
    ]
    malformed += ['{"a": 1}],"closed":true} junk', '{"a": 1}],"seal":0} junk']
    input_df = make_df(spark, "text string", [(text,) for text in valid + malformed])
    parsed_df = with_parsed_object(input_df, "text", "map<string, variant>", "body")
    assert collect_sorted_tuples(
        parsed_df.filter("body IS NOT NULL"), "text"
    ) == sorted(zip(valid))


def test_missing_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="field_mapping"):
        LandingZone(spark, str(tmp_path)).table("field_mapping")


def test_schema_errors_include_column_name(spark, tmp_path):
    invalid_table = pa.table({"portfolio_id": ["1"], "extra": [1]})
    pq.write_table(invalid_table, tmp_path / "manual_claims.parquet")
    assert LandingZone(spark, str(tmp_path)).schema_problems("manual_claims") == [
        "manual_claims.portfolio_id is string, expected bigint",
        "manual_claims.claim_id is missing, expected string",
    ]


def test_loads_tag_lists_from_csv_files(spark, tmp_path, settings, caplog):
    lists_dir = tmp_path / "lists [new]"
    lists_dir.mkdir()
    (lists_dir / "b.csv").write_bytes(
        b'tag\r\nT1.power\r\n"a,""b"""\r\n\r\n padded \r\ntag\r\n'
    )
    (lists_dir / "a +1%.csv").write_bytes(b'tag\nT1.power\nT1.power\n""\n')
    (lists_dir / "notes.txt").write_text("tag\nnot a list\n")

    assert collect_sorted_tuples(load_tag_lists(spark, str(lists_dir), settings)) == [
        (" padded ", 1, 1, "b.csv"),
        ("T1.power", 3, 2, "a +1%.csv"),
        ('a,"b"', 1, 1, "b.csv"),
        ("tag", 1, 1, "b.csv"),
    ]
    assert "1 tags are listed more than once" in caplog.text


def test_reads_field_mapping_from_json_in_order(spark, tmp_path):
    path = tmp_path / "mapping.json"
    with pytest.raises(InputError):
        read_field_mapping(spark, str(path))
    path.write_text(
        json.dumps([{"from": "b", "to": "B*"}, {"from": "a", "to": "A*"}], indent=2)
    )
    mapping_df = read_field_mapping(
        spark, str(path), source_member="from", target_member="to"
    )
    assert collect_sorted_tuples(mapping_df) == [(1, "b", "B*"), (2, "a", "A*")]
