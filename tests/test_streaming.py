import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lodgewise.streaming import loads as L
from lodgewise.session import stream_dir
from tests.oracle import assert_same, duck_query

CASES = [
    ("lease_interval_upsert", L.lease_interval_upsert, L.LEASE_INTERVAL_UPSERT_SQL, ["lease_interval_id"]),
    ("lead_funnel_daily_stream", L.lead_funnel_daily_stream, L.LEAD_FUNNEL_DAILY_STREAM_SQL,
     ["community_skey", "activity_date"]),
    ("daily_leasing_stream_latest", L.daily_leasing_stream_latest, L.DAILY_LEASING_STREAM_LATEST_SQL,
     ["floorplan_skey", "snapshot_date"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf, odd, which, name, fn, sql, key):
    root = sf if which == "sf" else odd
    assert_same(fn(spark, root), duck_query(root, sql), key=key)


def _split_source(table_file: str, pieces: int, order: str | None) -> tuple[str, list]:
    """Write the rows of ``table_file`` as ``pieces`` load files (in ``order`` or
    shuffled); return a fresh source folder and the pieces, not yet written."""
    t = pq.read_table(table_file).to_pandas()
    t = t.sort_values(order, kind="stable") if order else t.sample(frac=1.0, random_state=7)
    size = -(-len(t) // pieces)
    chunks = [t.iloc[i * size:(i + 1) * size] for i in range(pieces)]
    return tempfile.mkdtemp(prefix="src-", dir=os.environ.get("TMPDIR", "/tmp")), chunks


def _write_piece(folder: str, i: int, chunk, schema) -> None:
    import pyarrow as pa
    pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False),
                   os.path.join(folder, f"load-{i:03d}.parquet"))


def _run_in_two_starts(spark, table: str, root: str, order, start_job):
    """Deliver the first half of the load files, run, deliver the rest, run again
    from the same checkpoint; return the final result."""
    table_file = os.path.join(root, f"{table}.parquet")
    schema = pq.read_schema(table_file)
    folder, chunks = _split_source(table_file, 6, order)
    base = tempfile.mkdtemp(prefix="stream-")
    for i, c in enumerate(chunks[:3]):
        _write_piece(folder, i, c, schema)
    start_job(folder, base)
    for i, c in enumerate(chunks[3:], start=3):
        _write_piece(folder, i, c, schema)
    return start_job(folder, base)


def test_upsert_split_batches_and_restart(spark, tiny):
    def start(folder, base):
        return L.upsert_lease_intervals(spark, folder, base, max_files=1)
    got = _run_in_two_starts(spark, "lease_intervals", tiny, "loaded_at", start)
    assert_same(got, duck_query(tiny, L.LEASE_INTERVAL_UPSERT_SQL), key=["lease_interval_id"])


def test_funnel_split_batches_and_restart(spark, tiny):
    def start(folder, base):
        return L.stream_funnel_counts(spark, folder, base, max_files=1)
    got = _run_in_two_starts(spark, "lease_intervals", tiny, "loaded_at", start)
    assert_same(got, duck_query(tiny, L.LEAD_FUNNEL_DAILY_STREAM_SQL), key=["community_skey", "activity_date"])


def test_funnel_out_of_order_loads_move_counts(spark, odd):
    # Shuffled arrival: older versions arrive after newer ones and must not win.
    def start(folder, base):
        return L.stream_funnel_counts(spark, folder, base, max_files=1)
    got = _run_in_two_starts(spark, "lease_intervals", odd, None, start)
    assert_same(got, duck_query(odd, L.LEAD_FUNNEL_DAILY_STREAM_SQL), key=["community_skey", "activity_date"])


def test_daily_snapshots_late_and_shuffled_arrivals(spark, tiny):
    def start(folder, base):
        return L.upsert_daily_snapshots(spark, folder, base, max_files=1).select(
            "floorplan_skey", "snapshot_date", "net_preleased_beds", "loaded_at")
    got = _run_in_two_starts(spark, "daily_leasing", tiny, None, start)
    assert_same(got, duck_query(tiny, L.DAILY_LEASING_STREAM_LATEST_SQL), key=["floorplan_skey", "snapshot_date"])


def test_batch_stored_twice_counts_once(spark, tiny):
    # A stop between the write and its commit: the same loads are stored again.
    source, base = f"{tiny}/lease_intervals.parquet", tempfile.mkdtemp(prefix="stream-")
    L.stream_funnel_counts(spark, source, base)
    L.latest_rows(L.funnel_versions(spark.read.parquet(source)), ["lease_interval_id"]).write.mode("append").parquet(f"{base}/loads")
    assert_same(L.stream_funnel_counts(spark, source, base), duck_query(tiny, L.LEAD_FUNNEL_DAILY_STREAM_SQL),
                key=["community_skey", "activity_date"])


def test_similar_sources_have_their_own_folders(spark):
    long = "/x" * 100 + "/loads.parquet"
    paths = ["/d/a-b/t.parquet", "/d/a_b/t.parquet", "/p" + long, "/q" + long]
    assert len({stream_dir(spark, "job", p) for p in paths}) == 4
