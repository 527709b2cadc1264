"""Column helpers on small made-up rows, including a property test of Python rounding."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from draftwise.functions import (
    attribute_band,
    attribute_pct,
    dominant_attribute,
    kda,
    normalize_key,
    parse_player_id,
    python_round,
    roles_text,
    split_tags,
    win_flag,
)


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_python_round_known_cases(spark):
    vals = [0.125, 0.025, 2.675, 3.625, 29 / 8, 1.005, -2.675, 0.0, None]
    got = _one(spark, python_round("x", 2), [(v,) for v in vals], "x double")
    assert got == [None if v is None else round(v, 2) for v in vals]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60),
       st.integers(min_value=0, max_value=4))
def test_python_round_equals_python(spark, values, digits):
    got = _one(spark, python_round("x", digits), [(v,) for v in values], "x double")
    assert got == [round(v, digits) for v in values]


def test_python_round_on_kda_ratios(spark):
    pairs = [(k, d) for k in range(0, 80) for d in range(1, 40)]
    got = _one(spark, python_round(F.col("a") / F.col("b"), 2), pairs, "a int, b int")
    assert got == [round(a / b, 2) for a, b in pairs]


def test_kda_and_win_flag(spark):
    rows = [(15, 8, 14, True), (3, 0, 2, False), (1, None, 1, None), (None, 2, 2, True)]
    df = spark.createDataFrame(rows, "k int, d int, a int, w boolean")
    got = df.select(kda("k", "d", "a").alias("kda"), win_flag("w").alias("win")).collect()
    assert [r["kda"] for r in got] == [3.62, 5.0, None, None]
    assert [r["win"] for r in got] == [1, 0, 0, 1]


def test_normalize_key(spark):
    got = _one(spark, normalize_key("n"), [("R2-D0",), ("Kai'Sa",), ("Nunu & Willump",), (None,)], "n string")
    assert got == ["r2d0", "kaisa", "nunuwillump", None]
    assert _one(spark, normalize_key("n", keep="a-z0"), [("R2-D0",)], "n string") == ["rd0"]


def test_parse_player_id(spark):
    ids = ["a#b", "a#", "ab", "a#b#c", "", " Name #TAG ", "#"]
    got = [tuple(r) for r in _one(spark, parse_player_id("p"), [(i,) for i in ids], "p string")]
    assert got == [
        ("a", "b", True), ("a", "", True), (None, None, False), (None, None, False),
        (None, None, False), (" Name ", "TAG ", True), ("", "", True),
    ]


def test_split_tags(spark):
    got = _one(spark, split_tags("t"), [("Tank, Fighter,",), (None,), (" Mage\t,\nSupport ",), ("",)], "t string")
    assert got == [["Tank", "Fighter"], [], ["Mage", "Support"], []]


def test_bands_percentages_and_dominant(spark):
    vals = [3.99, 4.0, 6.99, 7.0, float("nan"), None, -1.0, 5.0, 12.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = df.select(attribute_band("v").alias("b"), attribute_pct("v").alias("p")).collect()
    assert [r["b"] for r in got] == ["Baixo", "Médio", "Médio", "Alto", "—", "—", "Baixo", "Médio", "Alto"]
    assert [r["p"] for r in got][:4] == [v * 10 for v in vals[:4]]
    assert [r["p"] for r in got][4:] == [0.0, 0.0, 0.0, 50.0, 100.0]
    rows = [(5.0, 5.0, 5.0), (float("nan"), 2.0, 3.0), (None, None, None), (1.0, 4.0, 4.0)]
    dom = dominant_attribute([("attack", "a"), ("defense", "d"), ("magic", "m")])
    assert _one(spark, dom, rows, "a double, d double, m double") == ["attack", "magic", None, "defense"]


def test_roles_text(spark):
    got = _one(spark, roles_text("r"), [(["TOP", None],), (["MIDDLE"],), ([],)], "r array<string>")
    assert got == ["TOP, ", "MIDDLE", ""]


def test_display_tenths_and_title(spark):
    from draftwise.functions import display_tenths, player_title

    vals = [0.25, 0.35, -0.25, 6.82, float("nan"), None, 3.96]
    got = _one(spark, display_tenths("v"), [(v,) for v in vals], "v double")
    # Math.round sends halves up: 0.25 -> 0.3, -0.25 -> -0.2.
    assert got == [0.3, 0.4, -0.2, 6.8, 0.0, 0.0, 4.0]
    assert _one(spark, player_title("n", "t"), [("Ann Lee", "BR1")], "n string, t string") == ["Ann Lee #BR1"]


def test_command_line_lists_and_runs_jobs(spark, sf0001, tmp_path, capsys):
    from draftwise.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "recommend " in listed and "build_meta " in listed
    assert main(["champion_role_stats", sf0001, str(tmp_path / "stats")]) == 0
    assert spark.read.parquet(str(tmp_path / "stats")).count() > 0
