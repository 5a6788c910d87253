import os

from riskloom.plans import history as H
from riskloom.session import local_path, scratch_path
from riskloom.streaming import jobs as S
from tests.compare import assert_same_rows


def test_instalment_stream_equals_batch_block(spark, sf001, duck001):
    out = S.stream_instalment_behaviour(spark, sf001)
    assert_same_rows(out.select(*H.instalment_behaviour_block(spark, sf001).columns),
                     duck001.execute(H.INST2_BLOCK_SQL).df())


def test_card_stream_equals_batch_block(spark, odd, duck_odd):
    out = S.stream_card_recent_block(spark, odd)
    cols = ["sk_id_curr", "window_months", "source_column", "value_count", "value_mean",
            "value_min", "value_max", "value_sum"]
    assert_same_rows(out.select(*cols), duck_odd.execute(H.CC_RECENT_BLOCK_SQL).df())


def test_instalment_stream_resumes_without_double_counting(spark, sf001, duck001):
    folder = scratch_path(spark, "stream-resume")
    source = f"{sf001}/installments_payments.parquet"
    S.instalment_behaviour_stream(spark, source, folder)
    # A restart on the same checkpoint finds nothing new and changes nothing.
    again = S.instalment_behaviour_stream(spark, source, folder)
    assert_same_rows(again, duck001.execute(H.INST2_BLOCK_SQL).df())


def test_streams_do_not_depend_on_batching(spark, sf001, duck001):
    import tempfile

    folder = tempfile.mkdtemp(prefix="riskloom-parts-")
    inst = spark.read.parquet(f"{sf001}/installments_payments.parquet")
    inst.repartition(5).write.parquet(f"{folder}/inst")
    cards = spark.read.parquet(f"{sf001}/credit_card_balance.parquet")
    # Order by month text so late statements arrive in later batches.
    cards.repartitionByRange(4, "months_balance").write.parquet(f"{folder}/cards")
    inst_folder = scratch_path(spark, "t-inst")
    out = S.instalment_behaviour_stream(spark, f"{folder}/inst", inst_folder)
    assert_same_rows(out, duck001.execute(H.INST2_BLOCK_SQL).df())
    batches = os.listdir(os.path.join(local_path(inst_folder), "updates"))
    assert len([b for b in batches if b.startswith("batch=")]) >= 2
    cc = S.card_recent_stream(spark, f"{folder}/cards", scratch_path(spark, "t-cc"))
    assert_same_rows(cc, duck001.execute(H.CC_RECENT_BLOCK_SQL).df())


def test_compacted_log_reads_the_same(spark, sf001, duck001):
    import tempfile

    folder = tempfile.mkdtemp(prefix="riskloom-compact-")
    spark.read.parquet(f"{sf001}/installments_payments.parquet").repartition(3).write.parquet(
        f"{folder}/inst")
    log = scratch_path(spark, "t-compact")
    S.instalment_behaviour_stream(spark, f"{folder}/inst", log)
    upto = S.compact_upserts(spark, log, ["sk_id_curr"])
    assert upto >= 1
    assert_same_rows(S.current_table(spark, log, ["sk_id_curr"]),
                     duck001.execute(H.INST2_BLOCK_SQL).df())


def test_streams_resume_when_files_arrive_after_a_stop(spark, sf001, duck001, tmp_path):
    jobs = [
        ("installments_payments", S.instalment_behaviour_stream, H.INST2_BLOCK_SQL),
        ("credit_card_balance", S.card_recent_stream, H.CC_RECENT_BLOCK_SQL),
    ]
    for table, job, expected in jobs:
        source, state = str(tmp_path / table), scratch_path(spark, f"t-{table}")
        first, later = spark.read.parquet(f"{sf001}/{table}.parquet").randomSplit([0.5, 0.5], 7)
        first.repartition(3).write.parquet(source)
        job(spark, source, state, compact_every=2)
        later.repartition(2).write.mode("append").parquet(source)
        assert_same_rows(job(spark, source, state, compact_every=2), duck001.execute(expected).df())
        assert len(os.listdir(os.path.join(local_path(state), "snapshots"))) >= 2


def test_number_of_batches_does_not_grow_with_the_files(spark, tmp_path):
    payments = spark.range(240).selectExpr(
        "id AS sk_id_prev", "id % 7 AS sk_id_curr", "1D AS num_instalment_version", "1 AS num_instalment_number",
        "0D AS days_instalment", "CAST(id AS DOUBLE) AS days_entry_payment", "5D AS amt_instalment", "5D AS amt_payment",
    )
    source, state = str(tmp_path / "payments"), scratch_path(spark, "t-many-files")
    payments.repartition(24).write.parquet(source)
    found = S.instalment_behaviour_stream(spark, source, state)
    sums = {r["sk_id_curr"]: r["inst2__payment_delay__sum"] for r in found.collect()}
    assert sums == {k: sum(range(k, 240, 7)) for k in range(7)}
    batches = [b for b in os.listdir(os.path.join(local_path(state), "updates")) if b.startswith("batch=")]
    assert len(batches) == S.BACKLOG_BATCHES


def test_card_log_has_one_row_per_applicant_and_batch(spark, sf001):
    log = scratch_path(spark, "t-card-log")
    S.card_recent_stream(spark, f"{sf001}/credit_card_balance.parquet", log)
    assert not spark.read.parquet(f"{log}/updates").groupBy("sk_id_curr", "batch").count().where("count > 1").count()
