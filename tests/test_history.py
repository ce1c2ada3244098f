"""Name variants, order statistics, record history on hand-made rows, withdrawals, changes, and bests from archives."""

import datetime as dt
import io
import random
import unicodedata
import zipfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from liftrank.operators.bests import personal_bests, typed_entries
from liftrank.operators.names import lifter_name_variants
from liftrank.operators.standards import order_statistics
from liftrank.plans import jobs
from liftrank.plans.versions import bests_changes, upkeep_runs
from liftrank.preset import LIFTS, MEASURE
from liftrank.sources.archives import with_entry_order


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_statistics_search_only_one_range(spark):
    dice = random.Random(4)
    rows = [(g, float(dice.choice([100, 110, dice.randrange(1, 900)]))) for g in ["a"] * 700 + ["b"] * 3 + [None] for _ in range(1)] + [("b", None)]
    found = order_statistics(spark.createDataFrame(rows, "g string, value double"), ["g"], buckets=16).collect()
    values = defaultdict(list)
    for g, v in rows:
        if v is not None:
            values[g].append(v)
    want = {(g, level, len(v), next(x for x in sorted(v) if 100 * sum(y <= x for y in v) >= level * len(v))) for g, v in values.items() for level in (10, 25, 50, 75, 90, 95, 99)}
    assert set(map(tuple, found)) == want and len(found) == 21


def test_name_variants_equal_plain_version(spark, sf001):
    entries = spark.read.parquet(f"{sf001}/meet_entries.parquet")
    odd = [(-1, "José  Öz", "M"), (-2, "José Öz ", "M"), (-3, " JOSÉ ÖZ", "M"), (-3, " JOSÉ ÖZ", "M"), (-4, "Jose Öz", "M"), (-5, "josé öz", None), (-6, None, "M")]
    table = entries.select("row_id", "Name", "Sex").union(spark.createDataFrame(odd, "row_id long, Name string, Sex string"))
    groups = defaultdict(Counter)
    for r in table.distinct().collect():
        if r.Name is not None:
            groups[" ".join(unicodedata.normalize("NFC", r.Name).split()).lower(), r.Sex][r.Name] += 1
    want = {(name, sex, n, min(c, key=lambda k: (-c[k], k))) for (_, sex), c in groups.items() if len(c) > 1 for name, n in c.items()}
    found = lifter_name_variants(table).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want) > 3


def test_withdrawn_results_give_way(spark, sf0001, tmp_store):
    entries = spark.read.parquet(f"{sf0001}/meet_entries.parquet")
    want = personal_bests(typed_entries(entries.where("Place <> 'DD'")))
    assert _same(jobs.withdraw_results_job(spark, sf0001, tmp_store), want)
    assert _same(jobs.withdraw_results_job(spark, sf0001, tmp_store), want)


def test_changes_lead_from_the_first_version_to_the_last(spark, sf0001, tmp_store):
    store = upkeep_runs(spark, spark.read.parquet(f"{sf0001}/meet_entries.parquet"), tmp_store)
    long = lambda marker: {(r.Name, r.Sex, lift): r[MEASURE[lift]] for r in store.read(marker).collect() for lift in LIFTS if r[MEASURE[lift]] > 0}
    measures = [long(m) for m in store.markers()]
    changes = bests_changes(store).orderBy("version").collect()
    kinds = Counter()
    for r in changes:
        old = measures[r.version - 2].get((r.Name, r.Sex, r.lift))
        assert r.old_kg == old and r.new_kg == measures[r.version - 1][r.Name, r.Sex, r.lift]
        assert r.kind == ("new" if old is None else "raised" if r.new_kg > old else "context")
        kinds[r.version, r.kind] += 1
    for k in range(1, 5):
        assert kinds[k + 1, "new"] == len(measures[k].keys() - measures[k - 1].keys())
        assert kinds[k + 1, "raised"] == sum(kg > measures[k - 1].get(key, kg) for key, kg in measures[k].items())


def test_bests_from_archives_break_ties_by_archive_and_line(spark, tmp_path):
    def archive(rows):  # made-up exports
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as z:
            z.writestr("r.csv", "Name,Sex,Equipment,BodyweightKg,TotalKg\n" + "\n".join(rows))
        return packed.getvalue()

    later, earlier = archive(["Ann,F,Raw,60,300"]), archive(["Ann,F,Wraps,,290", "Ann,F,Straps,70,300", "Ann,F,Raw,71,300", "Bob,,Raw,80,1"])
    day = dt.datetime(2026, 1, 1)
    rows = [(9, "a", day, later), (2, "b", day, earlier), (3, "c", day, earlier), (4, "d", day, b"no archive")]
    spark.createDataFrame(rows, "archive_id long, file_name string, published_at timestamp, content binary").write.parquet(f"{tmp_path}/result_archives.parquet")
    found = {r.Name: r for r in jobs.bests_from_archives_job(spark, str(tmp_path), f"{tmp_path}/state").collect()}
    assert (found["Ann"].TotalEquipment, found["Ann"].TotalBodyweightKg, found["Ann"].TotalWeightClassKg) == ("Straps", 70, "76kg")
    assert found["Bob"].Sex is None and len(found) == 2
    quarantined = spark.read.parquet(f"{tmp_path}/state/ingest/quarantine").select("archive_id", F.left("reason", F.lit(10))).collect()
    assert [tuple(r) for r in quarantined] == [(4, "unreadable")]


def test_entry_order_holds_for_any_archive_number(spark):
    places = [(-5, 2), (7, 1), (7, 2), (1 << 40, 1), ((1 << 63) - 1, 3)]
    rows = spark.createDataFrame(places[::-1], "archive_id long, line long").repartition(3)
    assert [(r.archive_id, r.line) for r in sorted(with_entry_order(rows).collect(), key=lambda r: r.row_id)] == places


def test_archive_history(spark, sf001, tmp_path):
    archives = spark.read.parquet(f"{sf001}/result_archives.parquet")
    root = f"{tmp_path}/state"
    found = {r.archive_id: r for r in jobs.archive_ingest_history_job(spark, sf001, root).collect()}
    given = sorted(archives.collect(), key=lambda r: (r.published_at, r.archive_id))
    assert set(found) == {r.archive_id for r in given}
    first: dict[bytes, int] = {}
    for r in given:
        got = found[r.archive_id]
        try:
            names = zipfile.ZipFile(io.BytesIO(r.content)).namelist()
            status = "ingested" if any(n.endswith(".csv") for n in names) else "no_csv"
        except zipfile.BadZipFile:
            status = "unreadable"
        original = first.setdefault(bytes(r.content), r.archive_id)
        assert (got.run_year, got.status, got.copy_of) == (r.published_at.year, status, None if original == r.archive_id else original)
        assert got.lines > 0 if status == "ingested" else got.lines == 0
    assert {r.copy_of for r in found.values()} != {None}
    entries = spark.read.parquet(f"{root}/entries")
    rows = entries.count()
    assert sum(r.lines for r in found.values()) == rows == jobs.ingest_result_archives_job(spark, sf001).count()
    # The same runs again add neither entries nor history.
    assert len(jobs.archive_ingest_history_job(spark, sf001, root).collect()) == len(given)
    assert spark.read.parquet(f"{root}/entries").count() == rows and spark.read.parquet(f"{root}/history").count() == len(given)
