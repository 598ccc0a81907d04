"""Streaming jobs on a small made-up relay: repeats, re-sends, late lines and a restart."""

import datetime as dt
import os

import pandas as pd
import pytest

from wordmill.streaming import logs as log_streams
from wordmill.streaming.logs import kept_lines, read_table
from wordmill.workspace import setting

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# made up for the test: (path, line_offset, line, written_at, received_at)
WAVES = [
    [
        ("a.log", 0, "the cat", at(0), at(1)),
        ("a.log", 8, "the  dog", at(1), at(2)),
        ("a.log", 8, "the  dog", at(1), at(2)),
        ("b.log", 0, "x\ty", None, at(3)),
    ],
    [
        ("a.log", 0, "the cat", at(0), at(70)),
        ("b.log", 4, "late line", at(0) - dt.timedelta(days=3), at(71)),
        ("a.log", 17, "", at(5), at(72)),
    ],
    [
        ("a.log", 8, "other text", at(1), at(200)),
        ("c.log", 0, "the end", at(150), at(201)),
    ],
]


def write_wave(folder, i, rows):
    df = pd.DataFrame(rows, columns=["path", "line_offset", "line", "written_at", "received_at"])
    for c in ("written_at", "received_at"):
        df[c] = pd.to_datetime(df[c]).dt.tz_localize("UTC")
    df.to_parquet(os.path.join(folder, f"wave-{i}.parquet"), index=False, coerce_timestamps="us")
    mtime = 1_700_000_000 + i
    os.utime(os.path.join(folder, f"wave-{i}.parquet"), (mtime, mtime))


def test_dedup_and_counts_across_a_restart(spark, tmp_path):
    source = tmp_path / "relay"
    source.mkdir()
    kept, counts = str(tmp_path / "kept"), str(tmp_path / "counts")
    ck1, ck2 = str(tmp_path / "ck1"), str(tmp_path / "ck2")
    for i, wave in enumerate(WAVES):
        write_wave(str(source), i, wave)
        log_streams.run_dedup(spark, str(source), kept, ck1)
        log_streams.run_word_counts(spark, kept, counts, ck2)
    got = {r.word: r.cnt for r in read_table(spark, counts).collect()}
    assert got == {"the": 3, "cat": 1, "dog": 1, "x": 1, "y": 1, "late": 1, "line": 1, "end": 1}
    rows = {(r.path, r.line_offset): (r.line, r.n_copies, r.received_at) for r in kept_lines(spark, kept).collect()}
    assert rows[("a.log", 0)] == ("the cat", 2, at(1))
    assert rows[("a.log", 8)] == ("the  dog", 3, at(2))
    assert len(rows) == 6


def test_dedup_takes_the_earliest_of_a_batch_without_a_call_per_file(spark, tmp_path):
    source, kept = tmp_path / "relay", str(tmp_path / "kept")
    source.mkdir()
    # made up for the test: lines of 50 files, each in three texts that arrive together, then once more
    early = [(f"{i}.log", 70_000, line, at(0), at(minute)) for i in range(50) for line, minute in (("later", 9), ("tie b", 5), ("tie a", 5))]
    write_wave(str(source), 0, early)
    write_wave(str(source), 1, [("7.log", 70_000, "again", at(0), at(1))])
    log_streams.run_dedup(spark, str(source), kept, str(tmp_path / "ck"))
    rows = kept_lines(spark, kept).collect()
    assert {r.path: (r.line, r.received_at, r.n_copies) for r in rows} == {f"{i}.log": ("tie a", at(5), 4 if i == 7 else 3) for i in range(50)}
    assert len(rows) == 50
    plan = log_streams.first_arrivals(log_streams.read_log_stream(spark, str(source)))._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and "WithState" not in plan


def test_windowed_counts_keep_late_lines(spark, tmp_path):
    source = tmp_path / "relay"
    source.mkdir()
    for i, wave in enumerate(WAVES):
        write_wave(str(source), i, wave)
    kept, hourly = str(tmp_path / "kept"), str(tmp_path / "hourly")
    log_streams.run_dedup(spark, str(source), kept, str(tmp_path / "ck1"))
    log_streams.run_windowed_counts(spark, kept, hourly, str(tmp_path / "ck2"))
    got = {(r.window_start, r.word): r.cnt for r in read_table(spark, hourly).collect()}
    late_hour = (at(0) - dt.timedelta(days=3)).replace(minute=0)
    assert got[(late_hour, "late")] == 1
    assert got[(T0, "the")] == 2
    assert got[(at(150).replace(minute=0), "end")] == 1
    assert not any(w == "x" for _, w in got)


def test_hourly_counts_take_lines_of_any_lateness(spark, tmp_path):
    source, kept, hourly = tmp_path / "relay", str(tmp_path / "kept"), str(tmp_path / "hourly")
    source.mkdir()
    # made up for the test: a clock far ahead, then a line written 40 days before
    waves = [[("a.log", 0, "now", at(0), at(1))], [("a.log", 9, "ahead", at(60 * 24 * 400), at(2))], [("b.log", 0, "now old", at(-60 * 24 * 40), at(3))]]
    for i, wave in enumerate(waves):
        write_wave(str(source), i, wave)
        log_streams.run_dedup(spark, str(source), kept, str(tmp_path / "ck1"))
        log_streams.run_windowed_counts(spark, kept, hourly, str(tmp_path / "ck2"))
    got = {(r.window_start, r.word): r.cnt for r in read_table(spark, hourly).collect()}
    assert got == {(at(0), "now"): 1, (at(60 * 24 * 400), "ahead"): 1, (at(-60 * 24 * 40), "now"): 1, (at(-60 * 24 * 40), "old"): 1}
    with pytest.raises(ValueError, match="another|own"):
        log_streams.run_windowed_counts(spark, kept, hourly, str(tmp_path / "ck3"))


def test_state_is_on_disk_in_few_partitions_whatever_the_session_says(spark, tmp_path):
    source = tmp_path / "relay"
    source.mkdir()
    write_wave(str(source), 0, WAVES[0])
    store = "spark.sql.streaming.stateStore.providerClass"
    with setting(spark, "spark.sql.shuffle.partitions", "40"), setting(spark, store, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        query = log_streams.run_dedup(spark, str(source), str(tmp_path / "kept"), str(tmp_path / "ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    state = next(p for p in query.recentProgress if p.stateOperators).stateOperators[0]
    assert state.numShufflePartitions == max(log_streams.LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
