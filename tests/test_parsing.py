"""Export decoding and parsing edge cases, and a round trip of every layout."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parley.operators import parse
from parley.plans import ingest
from parley.sources import exports as EX
from tests.conftest import export_rows

T = dt.datetime


def parsed(spark, text, **kw):
    return parse.parse_exports(EX.decode_exports(export_rows(spark, [text])), **kw).orderBy(
        "msg_seq").collect()


# Made-up header stamps, one per layout, all meaning 2024-03-05 21:07.
LAYOUTS = {
    "L1": "5/3/2024, 21:07 - ",
    "L2": "5/3/2024, 9:07 PM - ",
    "L3": "5/3/24, 21:07 - ",
    "L4": "5/3/24, 9:07 pm - ",
    "L5": "5-3-2024, 21:07 - ",
    "L6": "5.3.2024, 21:07 - ",
    "L7": "5/3/2024 21:07 - ",
    "L8": "5/3/24 21:07 - ",
}


@pytest.mark.parametrize("layout", sorted(LAYOUTS))
def test_each_layout(spark, layout):
    text = LAYOUTS[layout] + "A: x"
    lay = parse.detect_layout(EX.decode_exports(export_rows(spark, [text]))).collect()[0].layout
    assert lay == layout
    rows = parsed(spark, text)
    assert [(r.ts, r.author, r.message) for r in rows] == [(T(2024, 3, 5, 21, 7), "A", "x")]


@pytest.mark.parametrize("text", ["", "   \n\t ", "no header at all"])
def test_nothing_to_parse(spark, text):
    assert parsed(spark, text) == []


def test_intro_dropped(spark):
    rows = parsed(spark, "intro\n5/3/2024, 21:07 - A: x")
    assert [(r.msg_seq, r.message) for r in rows] == [(0, "x")]


def test_month_first_when_day_first_fails(spark):
    assert parsed(spark, "3/25/24, 9:07 - A: x")[0].ts == T(2024, 3, 25, 9, 7)


@pytest.mark.parametrize("space", [" ", " "])
def test_twelve_am(spark, space):
    assert parsed(spark, f"5/3/24, 12:07{space}AM - A: x")[0].ts == T(2024, 3, 5, 0, 7)


def test_two_digit_year_pivot(spark):
    assert parsed(spark, "5/3/99, 9:07 - A: x")[0].ts == T(1999, 3, 5, 9, 7)
    assert parsed(spark, "5/3/68, 9:07 - A: x")[0].ts == T(2068, 3, 5, 9, 7)


def test_impossible_date_dropped(spark):
    assert parsed(spark, "31/02/2024, 9:07 - A: x") == []


@pytest.mark.parametrize("body,author,message", [
    ("A: b: c", "A", "b: c"),
    ("A- hi", "A", "hi"),
    ("A:hi", "A", "hi"),
    ("A:", "A", ""),
    ("X added Y", "group_notification", "X added Y"),
    ("N" * 51 + ": hi", "group_notification", "N" * 51 + ": hi"),
])
def test_author_split(spark, body, author, message):
    r = parsed(spark, "5/3/2024, 21:07 - " + body)[0]
    assert (r.author, r.message) == (author, message)


def test_message_size_limit(spark):
    keep = parsed(spark, "5/3/2024, 21:07 - A: " + "x" * 9999)
    drop = parsed(spark, "5/3/2024, 21:07 - A: " + "x" * 10000)
    assert len(keep) == 1 and drop == []


def test_line_parser(spark):
    rows = parsed(spark, "5.3.24, 21:07 - A: x\n\ny")
    assert [(r.layout, r.ts, r.author, r.message) for r in rows] == [
        ("fallback", T(2024, 3, 5, 21, 7), "A", "x y")]


def test_line_parser_am_pm_and_seconds(spark):
    rows = parsed(spark, "5.3.24, 9:07 PM - A: x\n5.3.24, 9:08:30 - B: y")
    assert [(r.ts, r.author) for r in rows] == [(T(2024, 3, 5, 21, 7), "A"),
                                                (T(2024, 3, 5, 9, 8, 30), "B")]


def test_year_first(spark):
    rows = parsed(spark, "2024/03/05, 21:07 - A: x")
    assert [(r.layout, r.ts) for r in rows] == [("L0", T(2024, 3, 5, 21, 7))]


def test_bracketed_gives_nothing(spark):
    assert parsed(spark, "[5/3/24, 21:07:30] A: x") == []


def test_header_of_same_layout_cuts_body(spark):
    rows = parsed(spark, "5/3/2024, 21:07 - A: see 6/3/2024, 10:00 - B: y")
    assert [(r.author, r.message) for r in rows] == [("A", "see"), ("B", "y")]


def test_decoding(spark):
    text = "5/3/2024, 21:07 - Zoë: café\n"
    files = [text.encode("utf-8"), b"\xef\xbb\xbf" + text.encode("utf-8"),
             b"\xff\xfe" + text.encode("utf-16-le"), b"\xfe\xff" + text.encode("utf-16-be"),
             (text + " ").encode("latin-1")]
    rows = EX.decode_exports(export_rows(spark, files)).orderBy("export_id").collect()
    assert [r.encoding for r in rows] == ["utf-8", "utf-8-sig", "utf-16", "utf-16", "latin-1"]
    assert [r.text for r in rows] == [text] * 4 + [text + " "]


def test_round_trip_of_rendered_chat(spark):
    """Messages rendered in every layout parse back to themselves."""
    # Made-up messages, rendered as export text for the test.
    msgs = [(T(2024, 1, d, h, m), f"user{d % 3}", f"message {d} {h}:{m:02d} ok")
            for d in range(1, 25) for h, m in ((0, 5), (9, 30), (12, 0), (23, 59))]

    def render(layout, ts):
        d, mo, y, yy = ts.day, ts.month, ts.year, ts.year % 100
        h12 = ts.hour % 12 or 12
        ap = "AM" if ts.hour < 12 else "PM"
        return {
            "L1": f"{d}/{mo}/{y}, {ts.hour}:{ts.minute:02d} - ",
            "L2": f"{d}/{mo}/{y}, {h12}:{ts.minute:02d} {ap} - ",
            "L3": f"{d}/{mo}/{yy:02d}, {ts.hour}:{ts.minute:02d} - ",
            "L4": f"{d}/{mo}/{yy:02d}, {h12}:{ts.minute:02d} {ap.lower()} - ",
            "L5": f"{d}-{mo}-{y}, {ts.hour}:{ts.minute:02d} - ",
            "L6": f"{d}.{mo}.{y}, {ts.hour}:{ts.minute:02d} - ",
            "L7": f"{d}/{mo}/{y} {ts.hour}:{ts.minute:02d} - ",
            "L8": f"{d}/{mo}/{yy:02d} {ts.hour}:{ts.minute:02d} - ",
            "L0": f"{y}/{mo:02d}/{d:02d}, {ts.hour}:{ts.minute:02d} - ",
            "fallback": f"{d}.{mo}.{yy:02d}, {ts.hour}:{ts.minute:02d} - ",
        }[layout]

    layouts = list(LAYOUTS) + ["L0", "fallback"]
    texts = ["\n".join(render(lay, ts) + f"{a}: {m}" for ts, a, m in msgs) for lay in layouts]
    out = parse.parse_exports(EX.decode_exports(export_rows(spark, texts)))
    got = out.groupBy("layout").agg(F.collect_list(F.struct("msg_seq", "ts", "author", "message"))
                                    .alias("rows")).collect()
    assert {r.layout for r in got} == set(layouts)
    for r in got:
        rows = sorted((x.msg_seq, x.ts, x.author, x.message) for x in r.rows)
        assert rows == [(i, ts, a, m) for i, (ts, a, m) in enumerate(msgs)], r.layout


def test_quarantine_reasons(spark):
    files = ["", "[5/3/24, 21:07:30] A: x", "31/02/2024, 9:07 - A: x", "5/3/2024, 21:07 - A: x"]
    rows = ingest.quarantine_exports(export_rows(spark, files)).orderBy("export_id").collect()
    assert [(r.export_id, r.reason) for r in rows] == [
        (1, "blank"), (2, "no_stamp"), (3, "no_valid_rows")]


def test_load_export_files_from_a_folder(spark, tmp_path):
    # Made-up export files written for the test.
    (tmp_path / "a.txt").write_text("5/3/2024, 21:07 - A: x\n", encoding="utf-8")
    (tmp_path / "b.txt").write_bytes(b"\xff\xfe" + "6/3/2024, 10:00 - B: y\n".encode("utf-16-le"))
    (tmp_path / "skip.csv").write_text("not an export", encoding="utf-8")
    files = EX.load_export_files(spark, str(tmp_path))
    assert sorted(r.file_name for r in files.collect()) == ["a.txt", "b.txt"]
    rows = ingest.parse_latest_exports(files).collect()
    assert sorted((r.author, r.message) for r in rows) == [("A", "x"), ("B", "y")]
