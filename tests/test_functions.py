"""Edge cases of the column functions and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from delaylens.functions import (append_suffix, hour_of_day, is_numeric, line_name, minute_of_day,
                                 narrow_to_int, spelling_normal_form, title_case, unified_direction)
from delaylens.operators.profile import (except_all, intersect_distinct, overlap_counts,
                                         side_frequencies)
from delaylens.plans import tables


def _col(spark, values, ddl, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_numeric_rule(spark):
    kept = ["51", " 51 ", "51.7", "1e2", "-3", ".5", "52.0"]
    dropped = ["RAD", "29D", "1f", "NaN", "0x1A", "1_0", "", None, "inf", "35A", "N/A"]
    assert all(_col(spark, kept, "string", is_numeric))
    assert not any(_col(spark, dropped, "string", is_numeric))


def test_narrowing(spark):
    assert _col(spark, ["7.9", "-7.9", "51.7", " 52", "1e2", "abc", "3000000000"], "string",
                lambda c: narrow_to_int(c, from_text=True)) == [7, -7, 51, 52, 100, None, None]
    assert _col(spark, [5, 3000000000, None], "bigint", narrow_to_int) == [5, None, None]


def test_title_case_and_suffix(spark):
    got = _col(spark, ["ST. CLAIR WEST", "KING/BATHURST", "O'CONNOR DR", "(TO) UNION", "  PADDED  ", None],
               "string", title_case)
    assert got == ["St. Clair West", "King/bathurst", "O'connor Dr", "(to) Union", "  Padded  ", None]
    assert _col(spark, ["Main St", None], "string", append_suffix) == ["Main St, Toronto", None]


def test_line_names_and_directions(spark):
    assert _col(spark, ["YU", "yu", "YU/BD", None, "SHP"], "string", line_name) == [
        "Yonge-University (YU)", "yu", "YU/BD", None, "Sheppard (SHP)"]
    assert _col(spark, [" nb ", "S/B", "Both Ways", "bw", "e", "X", None], "string", unified_direction) == [
        "N", "S", "B", "B", "E", None, None]


def test_clock_texts(spark):
    texts = ["12:35:00 AM", "1:59", "17:14", " 5:14:00 pm ", "12:00:00 PM", "24:00", "13:00:00 PM",
             "7:5", "abc", None, "09:05"]
    assert _col(spark, texts, "string", hour_of_day) == [0, 1, 17, 17, 12, None, None, None, None, None, 9]
    assert _col(spark, texts, "string", minute_of_day) == [35, 119, 1034, 1034, 720, None, None, None,
                                                           None, None, 545]


def test_spelling_normal_form(spark):
    # made-up place spellings with a no-break space, tabs and padding
    got = _col(spark, ["  king  st \t west ", "KING ST WEST", None], "string", spelling_normal_form)
    assert got == ["KING ST WEST", "KING ST WEST", None]


def test_dates_drop_the_time(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 31, 23, 59, 59),)], "d timestamp_ntz")
    assert df.select(F.to_date("d")).collect()[0][0] == dt.date(2023, 12, 31)


CODE_SHEET = "unnamed_0 string, unnamed_1 string, unnamed_2 string, unnamed_3 string, " \
             "unnamed_4 string, unnamed_5 string, unnamed_6 string, unnamed_7 string"


def _sheet(spark, pairs):
    return spark.createDataFrame([(None, None, l, f"{l} desc" if l else "left", None, None, r,
                                   f"{r} desc" if r else None) for l, r in pairs], CODE_SHEET)


def test_lookup_header_filter_and_join_fanout(spark):
    sheet = _sheet(spark, [("SUB RMENU CODE", "SRT RMENU CODE"), ("A", "X"), ("B", "A"), ("C", None),
                           (None, "Y")])
    codes = sorted(r[0] for r in tables.delay_code_lookup(sheet).collect())
    assert codes == ["A", "A", "B", "C", "X"]
    safe = sorted(r[0] for r in tables.delay_code_lookup(sheet, null_safe=True).collect())
    assert safe == ["A", "A", "B", "C", "X", "Y"]
    subway = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1), "1:00", "Sunday", "X STATION", code, 1, 2, "N", "YU", 5)
         for code in ["A", "X", "Y", None]],
        "date timestamp_ntz, time string, day string, station string, code string, min_delay bigint, "
        "min_gap bigint, bound string, line string, vehicle bigint")
    decoded = sorted(r["Delay_Code"] for r in tables.subway_delays(subway, tables.delay_code_lookup(sheet)).collect())
    assert decoded == ["A", "A", "X"]
    kept = tables.subway_delays(subway, tables.delay_code_lookup(sheet), how="left")
    assert sorted((c is None, c) for c in (r["Delay_Code"] for r in kept.collect())) == [
        (False, "A"), (False, "A"), (False, "X"), (True, None), (True, None)]


def test_bag_operators_and_overlap_counts(spark):
    a = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "v string")
    b = spark.createDataFrame([("a",), ("b",), ("d",), (None,)], "v string")
    assert sorted(r[0] for r in except_all(a, b).collect()) == ["a", "c"]
    assert sorted(r[0] for r in except_all(b, a).collect()) == ["d"]
    assert sorted((r[0] is None, r[0]) for r in intersect_distinct(a, b).collect()) == [
        (False, "a"), (False, "b"), (True, None)]
    counts = overlap_counts(side_frequencies(a, b, ["v"]), "a", "b").collect()[0]
    assert (counts["uncommon"], counts["common"]) == (3, 3)
