"""Small raw feeds built by the tests.

All rows here are made up for the tests; they imitate the feed's layouts and
its defects (repeats, other time layouts, blanks, negative and non-numeric
watch times).
"""

from playtrail.schemas import RAW_SCHEMA

GOLDEN = [
    ("u1", "play", "2024-01-06 10:00:00", "mobile", "NA", "100.00", "c1"),
    ("u1", "play", "2024-01-06 10:00:00", "mobile", "NA", "100.00", "c1"),
    ("u1", "play", "06/01/2024 10:00:00", "mobile", "NA", "100.00", "c1"),
    ("u2", "play", "2024-01-07T23:59:59", None, "EU", None, "c1"),
    ("u2", "pause", "01-08-2024 00:00:00", "tablet", None, "30.50", "c2"),
    ("u3", "play", "2024-01-08 09:00:00", "desktop", "EU", "-5.00", "c2"),
    ("u3", "play", "not-a-time", "desktop", "EU", "-7.00", "c2"),
    ("u3", "play", "02/01/2024 08:15:00", "desktop", "EU", "abc", "c2"),
    ("u1", "like", "2024-01-08 09:30:00", "mobile", "NA", "NaN", "c2"),
    ("u2", "play", "2024-01-08 21:00:00", "tablet", "EU", "60.25", "c2"),
]


def raw_df(spark, rows=GOLDEN):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def bronze_rows(rows, ingestion_ts, source="feed.csv"):
    return [tuple(r) + (ingestion_ts, source) for r in rows]
