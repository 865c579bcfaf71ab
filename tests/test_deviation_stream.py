"""The broker's quotes against the public feed as two streams: order of arrival, late quotes, a restart."""

from __future__ import annotations

import pytest

from quotebars import schemas
from quotebars.streaming.deviation import read_broker_deviation, start_broker_deviation

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


@pytest.mark.parametrize("broker_first", [True, False])
def test_either_stream_may_run_ahead(spark, tmp_path, broker_first):
    broker, public, sink, checkpoint = (str(tmp_path / p) for p in ("broker", "public", "sink", "checkpoint"))

    def land_broker(*rows):
        filled = [(s, None, DAY + at, bid, ask, 6) for s, at, bid, ask in rows]
        spark.createDataFrame(filled, schemas.TERMINAL_TICKS_RAW).coalesce(1).write.mode("append").parquet(broker)

    def land_public(*rows):
        filled = [(seq, s, None if at is None else DAY + at, bid, ask, 1.0) for seq, s, at, bid, ask in rows]
        spark.createDataFrame(filled, schemas.QUOTE_TICKS_RAW).coalesce(1).write.mode("append").parquet(public)

    def run():
        query = start_broker_deviation(spark, broker, public, sink, checkpoint, 1, 2)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def first_broker():
        land_broker(("A", HOUR - 1, 4.0, 6.0), ("A", MINUTE, 2.0, 4.0), ("B", 5, 1.0, 1.0))
        # nearly an hour late; a repeat counts again; a side that was not quoted does not count
        land_broker(("A", 10, 3.0, 5.0), ("A", 10, 3.0, 5.0), ("A", 11, 0.0, 5.0), ("A", 2 * MINUTE + 1, 1.0, 1.0))
        land_broker(("A", HOUR, 7.0, 7.0))

    def first_public():
        land_public((1, "A", HOUR - 1, 5.0, 5.0), (2, "A", None, 9.0, 9.0), (3, "A", 20, 9.0, 9.0))
        # of equal times the highest seq counts
        land_public((5, "A", 10, 1.0, 1.0), (4, "A", 10, 8.0, 8.0), (6, "A", MINUTE, 2.0, None), (7, "A", MINUTE + 1, float("nan"), 1.0))
        land_public((8, "A", HOUR + 1, 7.0, 7.0))

    steps = [first_broker, first_public] if broker_first else [first_public, first_broker]
    for side in (broker, public):
        (land_broker if side == broker else land_public)()
    for step in steps:
        step()
        run()
    for day in (1, 2):
        land_broker((None, day * DAY, None, None))
        land_public((None, None, day * DAY, None, None))
    run()
    rows = read_broker_deviation(spark, sink).selectExpr("symbol", f"(unix_millis(minute) - {DAY}) div 60000", "quotes", "matched", "mean_deviation", "max_deviation").collect()
    assert sorted(map(tuple, rows)) == [
        ("A", 0, 2, 2, 3.0, 3.0),
        ("A", 1, 1, 1, 6.0, 6.0),
        ("A", 2, 1, 0, None, None),
        ("A", 59, 1, 1, 0.0, 0.0),
        ("A", 60, 1, 1, 2.0, 2.0),
        ("B", 0, 1, 0, None, None),
    ]
