"""Intake of a delivery: status of each lane, what is stored, and repeated or broken runs."""

import pytest

from varloom.jobs import reads
from varloom.sinks import commits

SHEET = "entry_id long, sample string, library string, lane int, flowcell string, r1_file string, r2_file string, platform string"
LINES = "line_id long, file string, line_no long, line string"


def fastq(name, n, **change):
    """Lines of a file with n made-up records; `change` replaces lines by their number, None drops them."""
    lines = [x for i in range(n) for x in (f"@read{i}/{name[-1]}", "ACGT", "+", "IIII")]
    lines = [change.get(f"l{k}", line) for k, line in enumerate(lines, 1)]
    return [(name, k, line) for k, line in enumerate(lines, 1) if line is not None]


@pytest.fixture
def folder(spark, tmp_path):
    lane = lambda sample, n, r1=None, r2=None, platform="ILLUMINA": (sample, "lib", n, "F", r1 or f"{sample}{n}_1", r2 or f"{sample}{n}_2", platform)
    sheet = [lane("ok", 1), lane("ok ", 1, "ok1_1", "ok1_2", "illumina"), lane("OK", 2), lane("old", 1), lane("two", 1), lane("two", 1, r1="ok1_1"),
             lane("gone", 1), lane("cut", 1), lane("short", 1), lane("name", 1)]
    lines = [*fastq("ok1_1", 3), *fastq("ok1_2", 3), *fastq("OK2_1", 2), *fastq("OK2_2", 2), *fastq("old1_1", 1), *fastq("old1_2", 1),
             *fastq("gone1_1", 1), *fastq("cut1_1", 2, l8=None), *fastq("cut1_2", 2), *fastq("short1_1", 2), *fastq("short1_2", 1),
             *fastq("name1_1", 2), *fastq("name1_2", 2, l5="@other/2")]
    table = lambda rows, schema, name: spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    table(sheet, SHEET, "delivery_sheet")
    table([lane("old", 1, r1="elsewhere")], SHEET, "sample_sheet")
    table(lines, LINES, "delivery_fastq_lines")
    return str(tmp_path)


WANT = [("OK", 2, "accepted", 2), ("cut", 1, "malformed", 0), ("gone", 1, "missing_file", 0), ("name", 1, "unpaired", 0),
        ("ok", 1, "accepted", 3), ("old", 1, "known", 0), ("short", 1, "unpaired", 0), ("two", 1, "conflict", 0)]


def test_lanes_are_stored_whole_and_once(spark, folder, monkeypatch):
    store = f"{folder}/store"
    append = commits.append_units

    def broken(rows, path, *rest):
        if path.endswith("pairs"):  # rows are written, but the run ends before they are committed
            rows.limit(2).write.parquet(f"{path}/rows/batch=b-lost")
            raise RuntimeError("stopped")
        return append(rows, path, *rest)

    monkeypatch.setattr(commits, "append_units", broken)
    with pytest.raises(RuntimeError):
        reads.accept_delivery(spark, folder, store)
    monkeypatch.undo()
    for _ in range(2):
        got = reads.accept_delivery(spark, folder, store)
        assert sorted((r.sample, r.lane, r.status, r.pairs) for r in got.collect()) == WANT
        pairs = commits.read_units(spark, f"{store}/pairs").collect()
        assert sorted((p.sample, p.lane, p.ordinal, p.r1_name, p.r2_seq) for p in pairs) == [
            ("OK", 2, 0, "read0/1", "ACGT"), ("OK", 2, 1, "read1/1", "ACGT"),
            *[("ok", 1, i, f"read{i}/1", "ACGT") for i in range(3)]]
        bad = commits.read_units(spark, f"{store}/quarantine").collect()
        assert [(b.file, b.ordinal, b.reason) for b in bad] == [("cut1_1", 1, "truncated")]
