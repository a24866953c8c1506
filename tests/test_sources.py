"""Reading headed event CSV files: text must come back exactly as written."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from milemarts.operators import load
from milemarts.sources import tables

# Made-up landed lines: a quoted comma, a quoted quote, a line break inside a
# campaign tag, trailing blanks, a non-ASCII tag, empty fields and a token.
CSV_TEXT = (
    "country,event_time,user_id,event_type,transaction_category,miles_amount,platform,utm_source\n"
    'SG,2025-03-01 10:00:00,u1,earn,"dining, fine",25.16,ios,"cmp ""spring"""\n'
    'sg,2025-03-01T11:00:00.5,u2,Earn,travel ,-3400,web,"line one\nline two"\n'
    "KR,2025-02-30 10:00:00,u3,view,,,android,café\n"
    "NA,,,login,NA,None,web,\n"
)


def test_csv_text_is_kept_exactly_and_loads(spark):
    folder = tempfile.mkdtemp(prefix="milemarts-csv-")
    with open(os.path.join(folder, "collector-1.csv"), "w", encoding="utf-8") as f:
        f.write(CSV_TEXT)
    landed = tables.read_events_csv(spark, folder)
    rows = sorted(landed.select("user_id", "transaction_category", "utm_source", "country").collect(), key=lambda r: r.user_id or "")
    assert [tuple(r) for r in rows] == [
        (None, "NA", None, "NA"),
        ("u1", "dining, fine", 'cmp "spring"', "SG"),
        ("u2", "travel ", "line one\nline two", "sg"),
        ("u3", None, "café", "KR"),
    ]
    assert landed.where(F.col("source_file").endswith("collector-1.csv")).count() == 4
    raw = load.load_raw_events(landed)
    assert raw.count() == 3
    assert load.quarantine_bad_events(landed).select("user_id").collect()[0].user_id == "u3"
    anonymous = raw.where(F.col("event_type") == "login").first()
    assert anonymous.user_id is None and anonymous.country is None and anonymous.miles_amount is None
