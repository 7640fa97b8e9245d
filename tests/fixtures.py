"""Small hand-built feeds. All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from liftoff.schema import FEED

LANDED = datetime(2024, 1, 1, 12, 0, 0)


def record(
    name,
    rocket_id,
    family,
    mission,
    pad_id,
    location_id,
    country,
    launch_count,
    status,
    net,
    *,
    variant="",
    latitude="28.5",
    rocket=True,
):
    """One upstream record as delivered: every leaf is text."""
    mission_struct = None
    if mission is not None:
        mid, mname, orbit, desc = mission
        mission_struct = (str(mid), mname, "Science", desc, None if orbit is None else (orbit,))
    rocket_struct = (str(rocket_id), (str(rocket_id), f"Rocket {rocket_id}", family, variant)) if rocket else None
    pad = (
        str(pad_id),
        f"Pad {pad_id}",
        latitude,
        "-80.25",
        (str(location_id), f"Site {location_id}", country, str(launch_count), "0"),
    )
    return {
        "id": f"id-{name}",
        "name": name,
        "net": net,
        "last_updated": "2023-01-01T00:00:00Z",
        "status": (str(status), f"Status {status}", f"Description {status}"),
        "rocket": rocket_struct,
        "mission": mission_struct,
        "pad": pad,
    }


def worked_pages():
    """Nine records on three pages of four: ties, NULL groups, first-wins, a repeat."""
    first = (10, "First", "Low", "Text")
    pages = [
        [
            record("L0", 1, "Alpha", first, 100, 1, "USA", 5, 3, "2020-01-10T00:00:00Z"),
            record("L1", 2, "Alpha", None, 100, 1, "USA", 6, 3, "2020-06-01T00:00:00Z"),
            record("L2", 3, "Beta", (11, "Bare", None, ""), 200, 2, "CHN", 2, 4, "2020-07-01T00:00:00Z"),
            record("L3", 4, "Alpha", (10, "Second", "Low", "Text"), 200, 2, "CHN", 2, 7, "2020-12-31T23:59:59Z"),
        ],
        [
            record("L4", 5, "", (12, "Old", "Low", "Text"), 300, 3, "KAZ", 1, 3, "1957-10-04T19:28:34Z"),
            record("L5", 6, "Gamma", None, 100, 1, "USA", 7, 1, "2021-03-01T00:00:00Z"),
            record("L6", 3, "Beta-2", (11, "Filled", "High", "Full"), 200, 2, "CHN", 3, 3, "2021-01-01T00:00:00Z"),
            record("L6", 3, "Beta-2", (11, "Filled", "High", "Full"), 200, 2, "CHN", 3, 3, "2021-01-01T00:00:00Z"),
        ],
        [record("L7", 7, "Beta", (13, "Last", "Low", "Text"), 101, 1, "USA", 8, 3, None)],
    ]
    return pages


def feed_rows(pages, landed=LANDED):
    rows = []
    for page_no, recs in enumerate(pages):
        for pos, r in enumerate(recs):
            rows.append((page_no, pos, landed, *[r[f] for f in ("id", "name", "net", "last_updated", "status", "rocket", "mission", "pad")]))
    return rows


def feed_frame(spark, pages, landed=LANDED):
    return spark.createDataFrame(feed_rows(pages, landed), FEED)
