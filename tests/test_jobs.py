"""Laws of the monthly jobs and the streams, on the smallest tables."""

import time
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from rosterlens.operators.people import RosterInputs, build_people
from rosterlens.plans import refresh
from rosterlens.plans.roster import area_stats_of
from rosterlens.sources.tables import read_table
from rosterlens.streaming.area_stats_stream import start_area_stats_stream
from rosterlens.warehouse import Warehouse


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def seeded(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / f"wh-{uuid.uuid4().hex}"))
    wh.replace(read_table(spark, sf0001, "roster"), "roster")
    return wh


@pytest.fixture(scope="module")
def lookups(spark, sf0001):
    return read_table(spark, sf0001, "name_lexicon"), read_table(spark, sf0001, "name_overrides")


def test_ingest_is_idempotent(spark, sf0001, seeded):
    exports = read_table(spark, sf0001, "roster_export")
    before = rows(seeded.read("roster"))
    stored = {r.month for r in seeded.read("roster").select("month").distinct().collect()}
    appended = refresh.ingest_exports(seeded, exports).collect()
    assert appended and all(r.month not in stored for r in appended)
    after = rows(seeded.read("roster"))
    assert sorted(before + [tuple(r) for r in appended], key=str) == after
    assert refresh.ingest_exports(seeded, exports).count() == 0
    assert rows(seeded.read("roster")) == after


def test_refresh_twice_and_single_month(spark, sf0001, seeded, lookups):
    exports = read_table(spark, sf0001, "roster_export")
    first = rows(refresh.monthly_refresh(seeded, exports, *lookups))
    assert rows(refresh.monthly_refresh(seeded, exports, *lookups)) == first
    full_people = rows(seeded.read("people"))
    full_area = rows(seeded.read("area_stats"))
    expected = rows(build_people(RosterInputs(seeded.read("roster"), *lookups)))
    assert full_people == expected
    newest = seeded.read("roster").agg(F.max("month")).first()[0]
    single = rows(refresh.refresh_single_month(seeded, *lookups))
    assert single == [r for r in full_area if r[0] == newest]
    assert rows(seeded.read("people")) == full_people
    assert rows(seeded.read("area_stats")) == full_area


def test_area_stats_stream_matches_batch(spark, sf0001, tmp_path, lookups):
    roster = read_table(spark, sf0001, "roster")
    landing = str(tmp_path / "roster_pieces")
    roster.repartition(5).write.parquet(landing)
    out = Warehouse(spark, str(tmp_path / "out"))
    q = start_area_stats_stream(spark, landing, str(tmp_path / "ckpt"), out, *lookups, max_files_per_trigger=2)
    q.awaitTermination()
    want = area_stats_of(build_people(RosterInputs(roster, *lookups)))
    assert rows(out.read("area_stats")) == rows(want)


def test_area_stats_stream_survives_a_stop_while_storing(spark, sf0001, tmp_path, lookups, monkeypatch):
    roster = read_table(spark, sf0001, "roster")
    landing, checkpoint = str(tmp_path / "roster_pieces"), tmp_path / "ckpt"
    roster.repartition(4).write.parquet(landing)
    out = Warehouse(spark, str(tmp_path / "out"))
    start = lambda: start_area_stats_stream(spark, landing, str(checkpoint), out, *lookups, max_files_per_trigger=1)
    replace, calls = Warehouse.replace_months, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 3:
            # the counts that the batch has just written are lost
            parts = sorted((checkpoint / "counts/turn=0").glob("*.parquet"))
            assert parts
            for part in parts:
                part.unlink()
            raise RuntimeError("stopped")
        return replace(*args)

    monkeypatch.setattr(Warehouse, "replace_months", stopping)
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    start().awaitTermination()
    assert len(calls) == 5
    assert rows(out.read("area_stats")) == rows(area_stats_of(build_people(RosterInputs(roster, *lookups))))


def test_pending_month_refresh_equals_full_rebuild(spark, sf0001, tmp_path, lookups):
    roster = read_table(spark, sf0001, "roster")
    months = sorted(r.month for r in roster.select("month").distinct().collect())
    full = Warehouse(spark, str(tmp_path / "full"))
    full.replace(roster, "roster")
    refresh.rebuild_derived(full, *lookups)
    inc = Warehouse(spark, str(tmp_path / "inc"))
    inc.replace(roster.where(F.col("month") < months[-3]), "roster")
    refresh.rebuild_derived(inc, *lookups)
    inc.replace_months(roster.where(F.col("month") >= months[-3]), "roster")
    assert refresh.refresh_pending_months(inc, *lookups) == months[-3:]
    assert refresh.refresh_pending_months(inc, *lookups) == []
    for table in ("people", "area_stats", "area_role_stats", "role_stats"):
        assert rows(inc.read(table)) == rows(full.read(table))


def test_incremental_monthly_refresh_equals_full(spark, sf0001, tmp_path, lookups):
    exports = read_table(spark, sf0001, "roster_export")
    full, inc = (Warehouse(spark, str(tmp_path / n)) for n in ("full", "inc"))
    for wh in (full, inc):
        wh.replace(read_table(spark, sf0001, "roster"), "roster")
        refresh.rebuild_derived(wh, *lookups)
    a = rows(refresh.monthly_refresh(full, exports, *lookups))
    b = rows(refresh.monthly_refresh(inc, exports, *lookups, incremental=True))
    assert a == b
    for table in ("people", "area_stats", "area_role_stats", "role_stats"):
        assert rows(inc.read(table)) == rows(full.read(table))


def test_refresh_of_an_older_month_leaves_the_rest(spark, sf0001, seeded, lookups):
    refresh.rebuild_derived(seeded, *lookups)
    before = rows(seeded.read("area_stats"))
    months = sorted(r.month for r in seeded.read("roster").select("month").distinct().collect())
    chosen = months[len(months) // 2]
    got = rows(refresh.refresh_single_month(seeded, *lookups, month=chosen))
    assert got == [r for r in before if r[0] == chosen]
    assert rows(seeded.read("area_stats")) == before


def test_reports_store_their_tables_by_month(spark, sf0001, tmp_path):
    import os

    from rosterlens.plans import roster as reports

    wh = Warehouse(spark, str(tmp_path / "stored"))
    reports.clean_roster(spark, sf0001, wh)
    reports.area_stats(spark, sf0001, wh)
    reports.role_stats(spark, sf0001, wh)
    for table in ("people", "area_stats", "area_role_stats", "role_stats"):
        parts = [p for p in os.listdir(tmp_path / "stored" / table) if p.startswith("month=")]
        assert parts, table
        assert wh.read(table).count() > 0
