"""Tests for reading catalog files from disk. The malformed files are synthetic."""

import json

from bunchwatch.sources import catalog
from bunchwatch.transit.stops import build_stop_name_lookup

STOPS_JSON = json.dumps(
    {
        "validFrom": "2024",
        "stopGroups": [{"fullName": "Náměstí", "stops": [{"gtfsIds": ["A"]}]}],
    },
    indent=2,
    ensure_ascii=False,
)


def test_malformed_file_is_reported_without_failing_the_load(spark, tmp_path):
    (tmp_path / "whole.json").write_text(STOPS_JSON, encoding="utf-8")
    (tmp_path / "cut.json").write_text(STOPS_JSON[:-1], encoding="utf-8")
    files = catalog.read_catalog_files(spark, str(tmp_path))
    assert build_stop_name_lookup(catalog.explode_catalog_groups(files)).collect() == [
        ("Náměstí", "A")
    ]
    assert catalog.find_malformed_files(files).collect() == [("cut.json",)]


def test_inferred_schema_includes_fields_omitted_from_explicit_schema(spark, tmp_path):
    (tmp_path / "whole.json").write_text(STOPS_JSON, encoding="utf-8")
    assert (
        catalog.read_catalog_with_inferred_schema(spark, str(tmp_path))
        .first()
        .validFrom
        == "2024"
    )
