"""How raw files with defects are read (made-up files for the test)."""

import json

from pyspark.sql import types as T

from reelhouse.sources import readers

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def test_csv_doubled_quotes_need_the_escape_option(spark, tmp_path):
    path = tmp_path / "c.csv"
    path.write_text('id,name\n1,"Smith, ""Jr"""\n')
    default = readers.scan_csv(spark, str(path), SCHEMA, header=True).first()
    escaped = readers.scan_csv(spark, str(path), SCHEMA, header=True, escape='"').first()
    assert escaped.name == 'Smith, "Jr"'
    assert default.name != escaped.name


def test_json_wrong_case_key_and_quoted_integer_become_null(spark, tmp_path):
    path = tmp_path / "j.json"
    path.write_text(json.dumps({"ID": 1, "name": "a"}) + "\n" + json.dumps({"id": "2", "name": "b"}) + "\n")
    got = readers.scan_json(spark, str(path), SCHEMA, multiline=False).collect()
    assert [r.id for r in got] == [None, None] and [r.name for r in got] == ["a", "b"]


def test_pretty_array_needs_multiline(spark, tmp_path):
    path = tmp_path / "a.json"
    path.write_text(json.dumps([{"id": 1, "name": "a"}, {"id": 2, "name": "b"}], indent=2))
    good = readers.scan_json(spark, str(path), SCHEMA, multiline=True).collect()
    assert sorted(r.id for r in good) == [1, 2]
    bad = readers.scan_json(spark, str(path), SCHEMA, multiline=False).collect()
    assert all(r.id is None for r in bad)
