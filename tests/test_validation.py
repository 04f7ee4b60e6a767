"""Problems of made-up SAM records."""

from varloom.jobs import alignments


def test_each_problem_is_found_and_sound_records_are_written(spark, tmp_path):
    def line(name, flag, contig="c", pos="5", cigar="4M", mate="*\t0", seq="ACGT", qual="IIII", group="r"):
        return f"{name}\t{flag}\t{contig}\t{pos}\t60\t{cigar}\t{mate}\t0\t{seq}\t{qual}\tRG:Z:{group}"

    cases = [
        ("@RG\tID:r\tSM:s", None), (line("good", 0), []), (line("good", 0), ["repeated"]), ("short\t0\tc", ["malformed"]), ("short\t0\tc", ["malformed"]),
        (line("pos", 0, pos="5x"), ["malformed"]), (line("group", 0, group="?"), ["no_sample"]), (line("where", 0, "d"), ["unknown_contig"]),
        (line("end", 0, pos="8"), ["past_end"]), (line("last", 0, pos="7"), []), (line("long", 0, cigar="2S3M1D", qual="III"), ["seq_length", "qual_length"]),
        (line("none", 0, cigar="*", seq="*", qual="III"), []), (line("unmapped", 4, "*", "0", "*"), []),
        (line("pair", 97, mate="=\t6"), []), (line("pair", 145, pos="6", mate="=\t5"), []), (line("pair", 2193, pos="2", mate="=\t5"), []),
        (line("alone", 65, mate="=\t6"), ["no_mate"]), (line("nobody", 1), ["no_mate"]),
        (line("three", 65, mate="=\t5"), ["many_mates"]), (line("three", 129, mate="=\t5"), []), (line("three", 129, pos="6", mate="=\t5"), []),
        (line("strand", 65, mate="=\t5"), ["mate_disagrees"]), (line("strand", 145, mate="=\t5"), []),
        (line("lost", 73, mate="=\t5"), []), (line("lost", 133, "c", "5", "*", "=\t6"), ["mate_disagrees"])]
    folder = str(tmp_path)
    spark.createDataFrame([(i, "f", t) for i, (t, _) in enumerate(cases)], "line_id long, file string, line string").write.parquet(f"{folder}/sam_lines.parquet")
    spark.createDataFrame([(0, ">c"), (1, "ACGTACGTAC")], "line_id long, line string").write.parquet(f"{folder}/genome_fasta.parquet")
    got = alignments.validate_alignments(spark, folder, f"{folder}/out").collect()
    assert sorted((r.line_id, r.problem) for r in got) == sorted((i, p) for i, (_, problems) in enumerate(cases) for p in problems or [])
    assert {r.name for r in got if r.problem == "malformed"} == {"short", "pos"}
    assert spark.read.parquet(f"{folder}/out/records").count() == sum(p == [] for _, p in cases)
    held = spark.read.parquet(f"{folder}/out/quarantine")
    assert {r.line for r in held.collect()} == {t for t, p in cases if p}
