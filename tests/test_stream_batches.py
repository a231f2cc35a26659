"""The streaming merge functions, driven directly with hand-built micro-batches.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from repotrend.functions.schemas import RESPONSES_DDL
from repotrend.operators import history as hist
from repotrend.sources.responses import ingestible_records
from repotrend.operators.merge import upsert_by_key
from repotrend.streaming import ingest, snapshots

OBS_DDL = snapshots.OBSERVATIONS_DDL
t = dt.datetime


def _obs(spark, rows):
    return spark.createDataFrame(
        [(r, f"o/r{r}", s, 0, "llm", "l", at, landed) for r, s, at, landed in rows], OBS_DDL
    )


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_history_batches_with_late_rows_and_repeats(spark):
    raw = spark.createDataFrame([(1, False, False), (2, False, False)], "id bigint, fork boolean, archived boolean")
    first = _obs(spark, [(1, 10, t(2026, 3, 1, 2), t(2026, 3, 1, 3)), (1, 30, t(2026, 3, 5, 2), t(2026, 3, 5, 3)),
                         (2, 5, t(2026, 3, 4, 2), t(2026, 3, 4, 3))])
    # a row for March 3 that lands days later, and a second observation of March 5
    late = _obs(spark, [(1, 20, t(2026, 3, 3, 9), t(2026, 3, 8, 1)), (1, 31, t(2026, 3, 5, 9), t(2026, 3, 8, 1))])
    state = snapshots.SnapshotState(tempfile.mkdtemp(prefix="history-stream-"))
    fold = snapshots.FoldBatch(state)
    fold(first, 0)
    fold(late, 1)
    once = _sorted(snapshots.read_history(spark, state, raw))
    fold(late, 1)  # the same batch again, as after a failure before the commit
    assert _sorted(snapshots.read_history(spark, state, raw)) == once
    expected = hist.backfill_star_history(first.unionByName(late), raw)
    assert once == _sorted(expected.select(*hist.BACKFILL_COLUMNS))
    day5 = [r for r in snapshots.read_history(spark, state, raw).collect() if r["repo_id"] == 1 and r["snapshot_date"].day == 5]
    assert (day5[0]["stars_count"], day5[0]["previous_stars"], day5[0]["days_since_last_snapshot"]) == (31, 20, 2)


def _page(load, term, items, status=200, page=1, at=t(2026, 3, 5, 2)):
    body = json.dumps({"total_count": len(items), "items": items}) if status == 200 else ""
    return (load, "search", term, None, None, page, status, at, body)


def _item(i, stars):
    return {"id": i, "name": f"r{i}", "full_name": f"o/r{i}", "stargazers_count": stars,
            "owner": {"login": "o", "type": "User"}}


def test_ingest_batches_withdraw_a_load_that_fails_later(spark):
    target = ingestible_records(spark.createDataFrame([_page("L0", "llm", [_item(1, 5)])], RESPONSES_DDL))
    state = ingest.IngestState(*(tempfile.mkdtemp(prefix="ingest-stream-") + p for p in ("/raw", "/state")))
    ingest.prepare(spark, state, target)
    merge = ingest.MergeBatch(state)
    good = spark.createDataFrame([_page("L1", "rag", [_item(1, 9), _item(2, 7)], at=t(2026, 3, 6, 2))], RESPONSES_DDL)
    failing = spark.createDataFrame([_page("L1", "nlp", [], status=500),
                                     _page("L2", "ai", [_item(3, 1)], at=t(2026, 3, 6, 3))], RESPONSES_DDL)
    merge(good, 0)
    assert {r["id"]: r["stargazers_count"] for r in ingest.read_table(spark, state).collect()} == {1: 9, 2: 7}
    merge(failing, 1)
    merge(failing, 1)  # repeated batch
    got = {r["id"]: (r["stargazers_count"], r["search_query"]) for r in ingest.read_table(spark, state).collect()}
    assert got == {1: (5, "llm"), 3: (1, "ai")}
    batch = upsert_by_key(target, ingestible_records(good.unionByName(failing)))
    assert _sorted(ingest.read_table(spark, state)) == _sorted(batch)
