"""CSV: lossless round trips, inferred reads, and staged-line parsing against a plain parser."""

import math
import os
import re
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from eventloom.schemas import EVENT_COLUMNS, EVENT_SCHEMA, STAGED_LINE_SCHEMA
from eventloom.sources import csv
from eventloom.sources.tables import read_table
from tests.compare import assert_same_bag


def odd_events(spark):
    t = datetime(2024, 1, 14, 21, 19, 46, 123456, tzinfo=timezone.utc)
    rows = [
        (t, "view", 1, 7, "a.b", " lumo ", 1.5, 9, "s1"),
        (t, "view", 2, 7, "", "", -0.0, 9, "s2"),
        (t, None, None, None, None, None, None, None, None),
        (t, "cart", 3, 7, 'x,"y"', "line\nbreak", float("nan"), 9, "s3"),
        (t, "cart", 4, 7, "\\N", "Ünïcødé ✓", float("inf"), 9, "s\\"),
        (None, "purchase", 5, 7, "  ", "007", 0.0, 9, '"'),
        (None, "purchase", 6, 7, "\0", "a\0", 0.0, 9, "s4"),
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_lossless_round_trip_of_odd_values(spark):
    df = odd_events(spark)
    path = tempfile.mkdtemp(prefix="csv-") + "/data.csv"
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, EVENT_SCHEMA)
    assert back.schema == EVENT_SCHEMA
    assert_same_bag(back.collect(), df.collect(), "csv round trip")


def test_inferred_read_of_staged_lines(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.01"), "staged_lines")
    path = tempfile.mkdtemp(prefix="csv-inferred-")
    df = csv.read_lines_inferred(spark, lines, path + "/files")
    assert set(EVENT_COLUMNS) <= set(df.columns)
    types = dict(df.dtypes)
    assert types["product_id"] in ("int", "bigint")
    assert df.count() == lines.where(F.col("line_no") > 0).count()


# A plain reading of the staged line format, one character at a time.
def parse_line(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == "\\" and i + 1 < n and line[i + 1] == '"':
                    buf.append('"')
                    i += 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    buf.append(line[i])
                    i += 1
            fields.append("".join(buf))
            if i < n and line[i] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j])
            i = j
        if i >= n:
            break
        i += 1
    if len(fields) != 9:
        return None
    values = [f if f != "" else None for f in fields]
    out = []
    for name, v in zip(EVENT_COLUMNS, values):
        if v is None:
            out.append(None)
        elif name == "event_time":
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z", v, re.ASCII):
                return None
            out.append(datetime.fromisoformat(v.replace("Z", "+00:00")))
        elif name in ("product_id", "category_id", "user_id"):
            if not re.fullmatch(r"[+-]?\d+", v, re.ASCII) or not -(2**63) <= int(v) < 2**63:
                return None
            out.append(int(v))
        elif name == "price":
            if v != "NaN" and not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v, re.ASCII):
                return None
            out.append(float(v))
        else:
            out.append(v)
    return out


def test_staged_lines_parse_like_a_plain_parser(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.01"), "staged_lines")
    # Made-up malformed and odd lines added to the real ones.
    extra = spark.createDataFrame(
        [
            ("made-up.csv", 0, ",".join(EVENT_COLUMNS)),
            ("made-up.csv", 1, '2024-01-14T01:02:03.5Z,view,1,2,"a,b","say \\"hi\\"",NaN,3," s "'),
            ("made-up.csv", 2, "2024-01-14T01:02:03Z,view,1,2,a,b,1.0,3"),
            ("made-up.csv", 3, "2024-01-14T01:02:03Z,view,1,2,a,b,1.0,3,s,extra"),
            ("made-up.csv", 4, '2024-01-14T01:02:03Z,view,1,2,"open,b,1.0,3,s'),
            ("made-up.csv", 5, "2024-01-14T01:02:03Z,view,99999999999999999999,2,a,b,1.0,3,s"),
            ("made-up.csv", 6, "yesterday,view,1,2,a,b,1.0,3,s"),
            ("made-up.csv", 7, '2024-01-14T01:02:03Z,,,"",a,b,,3,s'),
            ("made-up.csv", 8, "2024-01-14T01:02:03Z,view,1,2,a,b,12abc,3,s"),
        ],
        STAGED_LINE_SCHEMA,
    )
    everything = lines.unionByName(extra)
    parsed = csv.parse_staged_lines(everything)
    events, quarantine = parsed.where("well_formed").drop("line", "well_formed"), parsed.where("NOT well_formed").select("object_name", "line_no", "line")
    expected_good, expected_bad = [], []
    for r in everything.where(F.col("line_no") > 0).collect():
        parsed = parse_line(r.line)
        if parsed is None:
            expected_bad.append((r.object_name, r.line_no, r.line))
        else:
            expected_good.append((r.object_name, r.line_no, *parsed))
    assert_same_bag(events.collect(), expected_good, "parsed events")
    assert_same_bag(quarantine.collect(), expected_bad, "quarantine")
    assert len(expected_bad) >= 6
    odd = {r.line_no: r for r in events.where(F.col("object_name") == "made-up.csv").collect()}
    assert odd[1].category_code == "a,b" and odd[1].brand == 'say "hi"' and math.isnan(odd[1].price)
    assert odd[1].user_session == " s "
    assert odd[7].event_type is None and odd[7].category_id is None and odd[7].price is None
