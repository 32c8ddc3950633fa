"""Saving and loading tables in several formats and save modes."""

import pytest


def _types(df):
    return [(f.name, f.dataType) for f in df.schema.fields]

from revlens.plans import prepare
from revlens.sources.storage import load_table, new_run_dir, save_table


@pytest.mark.parametrize("fmt", ["parquet", "json", "orc", "csv"])
def test_round_trip_and_modes(spark, sf0001, fmt):
    df = prepare.cleaned(spark, sf0001)
    if fmt == "csv":
        df = df.drop("reviewText", "summary")
    path = new_run_dir(spark, f"round-trip-{fmt}")
    save_table(df, path, fmt, "overwrite")
    save_table(df, path, fmt, "overwrite")
    once = load_table(spark, path, fmt, schema=df.schema)
    assert _types(once) == _types(df)
    assert once.exceptAll(df).count() == 0 and df.exceptAll(once).count() == 0
    save_table(df, path, fmt, "append")
    twice = load_table(spark, path, fmt, schema=df.schema)
    assert twice.count() == 2 * df.count()
    assert twice.subtract(df).count() == 0


def test_table_round_trip_job(spark, sf0001):
    out = prepare.table_round_trip(spark, sf0001)
    expected = prepare.cleaned(spark, sf0001)
    assert _types(out) == _types(expected)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
