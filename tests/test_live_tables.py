"""Tables that streams keep current: each delivery's result against a fresh computation, on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest

from builders import TS, frame
from oracle import compare
from carepulse.streaming.booking_counts import BOOKING_COUNTS_LIVE_SQL, booking_counts_live
from carepulse.streaming.bursts import CHANGE_BURSTS_SQL, change_bursts
from carepulse.streaming.overdue import OVERDUE_RESULTS_SQL, overdue_results
from carepulse.streaming.upserts import current_rows, upsert


def fresh_counts(changes):
    once, latest = {}, {}
    for c in changes:
        once.setdefault(c["change_id"], c)
    for c in once.values():
        if c["appointment_id"] is not None and c["changed_at"] is not None:
            latest[c["appointment_id"]] = max(latest.get(c["appointment_id"], c), c, key=lambda x: (x["changed_at"], x["change_id"]))
    standing = [c for c in latest.values() if c["change_type"] != "delete"]
    key = lambda c: (c["doctor_id"], c["appt_datetime"] and c["appt_datetime"].date())
    cancelled = Counter(key(c) for c in standing if c["status"] == "Cancelled")
    return {k: (n, cancelled[k]) for k, n in Counter(map(key, standing)).items()}


def test_counts_equal_a_fresh_count_after_every_delivery(spark, scratch_dir):
    rng, sent, made = random.Random(1), [], 0
    for night in range(1, 6):
        new = []
        for _ in range(40):
            made += 1
            new.append({"change_id": made, "delivery_no": night, "change_type": rng.choice(["insert", "update", "update", "delete", None]),
                        "appointment_id": rng.choice([None, *range(12)]), "doctor_id": rng.choice([None, 1, 2]),
                        "changed_at": rng.choice([None, *[dt.datetime(2025, 1, d) for d in range(1, 20)]]),
                        "appt_datetime": rng.choice([None, TS("2025-03-01 09:00"), TS("2025-03-01 10:00"), TS("2025-03-02 09:00")]),
                        "status": rng.choice([None, "Scheduled", "Cancelled"])})
        new += [c | {"delivery_no": night} for c in rng.sample(sent, min(10, len(sent)))]
        frame(spark, "appointment_change", new).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/appointment_change.parquet")
        sent += new
        got = booking_counts_live(spark, scratch_dir, f"{scratch_dir}/out", f"{scratch_dir}/ck").collect()
        assert {(r.doctor_id, r.visit_date): (r.bookings, r.cancelled) for r in got} == fresh_counts(sent)
        assert len(got) == len(fresh_counts(sent))


def fresh_runs(changes):
    once, runs = {}, []
    for c in changes:
        once.setdefault(c["change_id"], c)
    usable = [c for c in once.values() if c["doctor_id"] is not None and c["changed_at"] is not None]
    for c in sorted(usable, key=lambda c: (c["doctor_id"], c["changed_at"])):
        last = runs[-1][-1] if runs else None
        if last and last["doctor_id"] == c["doctor_id"] and c["changed_at"] - last["changed_at"] <= dt.timedelta(minutes=30):
            runs[-1].append(c)
        else:
            runs.append([c])
    return sorted((r[0]["doctor_id"], r[0]["changed_at"], r[-1]["changed_at"], len(r), len({c["appointment_id"] for c in r} - {None}))
                  for r in runs if len(r) > 1)


def test_runs_equal_fresh_ones_after_every_delivery(spark, scratch_dir):
    # Many changes lie around midnight, exactly half an hour apart, or at the same time.
    rng, sent = random.Random(2), []
    for night in range(1, 5):
        new = [{"change_id": 100 * night + i, "delivery_no": night, "appointment_id": rng.choice([None, 1, 2, 3]), "doctor_id": rng.choice([None, 1, 2]),
                "changed_at": rng.choice([None, *[dt.datetime(2025, 1, 1, 21) + dt.timedelta(minutes=15 * k) for k in range(60)]])} for i in range(15)]
        new += [c | {"delivery_no": night} for c in rng.sample(sent, min(5, len(sent)))]
        frame(spark, "appointment_change", new).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/appointment_change.parquet")
        sent += new
        got = change_bursts(spark, scratch_dir, output=f"{scratch_dir}/out", checkpoint=f"{scratch_dir}/ck").collect()
        assert sorted(map(tuple, got)) == fresh_runs(sent)


def test_late_result_withdraws_the_alert(spark, scratch_dir):
    def deliver(*rows):
        made = [{"lab_result_id": i, "patient_id": 5, "sample_taken": taken and TS(taken), "result_date": done and TS(done)} for i, taken, done in rows]
        frame(spark, "lab_result", made).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/lab_result.parquet")
        got = overdue_results(spark, scratch_dir, dt.date(2025, 3, 10), output=f"{scratch_dir}/out", checkpoint=f"{scratch_dir}/ck").collect()
        assert len({r.lab_result_id for r in got}) == len(got)
        return {r.lab_result_id: (r.overdue_since, r.withdrawn_at) for r in got}

    due = TS("2025-03-03 08:00")
    assert deliver((1, "2025-03-01 08:00", None), (2, "2025-03-01 08:00", None), (3, "2025-03-08 00:00", None), (4, "2025-03-08 00:01", None),
                   (5, None, None), (6, "2025-03-01 08:00", "2025-03-03 08:00"), (7, "2025-03-01 08:00", "2025-03-03 08:01")) == {
        1: (due, None), 2: (due, None), 3: (TS("2025-03-10"), None), 7: (due, TS("2025-03-03 08:01"))}
    assert deliver((1, "2025-03-01 08:00", "2025-03-09 12:00"), (2, "2025-03-01 08:00", "2025-03-02 08:00"), (3, "2025-03-08 00:00", None)) == {
        1: (due, TS("2025-03-09 12:00")), 3: (TS("2025-03-10"), None), 7: (due, TS("2025-03-03 08:01"))}


def test_batch_reads_only_touched_buckets(spark, scratch_dir):
    rows = spark.range(500).selectExpr("id AS k", "id * 2 AS v")
    upsert(rows, scratch_dir, 0, ["k"])
    some = rows.where("k in (3, 4)")
    read = current_rows(spark, scratch_dir, rows.schema, ["k"], touched=some)
    assert read.count() < 100 and read.where("k in (3, 4)").count() == 2


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(booking_counts_live, BOOKING_COUNTS_LIVE_SQL), (overdue_results, OVERDUE_RESULTS_SQL),
                                     (change_bursts, CHANGE_BURSTS_SQL)])
def test_whole_feed_matches_sql(spark, request, data, job, sql):
    location = request.getfixturevalue(data)
    compare(job(spark, location), location, sql)
