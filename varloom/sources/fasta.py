"""Reference FASTA text (one row per line, with the line's ordinal) into tables.

Lines are tied to their contig by a forward fill of the last header over file
order, and offsets inside a contig by block-wise running sums
(`varloom.operators.ordered`), so no step needs the whole file in one task.

Structural errors make the job fail when it runs: a duplicate contig name, a
header with no name, or non-blank text before the first header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varloom.operators.ordered import DEFAULT_BLOCK, running_totals



def is_header():
    return F.col("line").startswith(">")


def stripped():
    """The line with all white space removed, case kept."""
    return F.regexp_replace(F.col("line"), r"\s+", "")


def headers(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per header line: line_id, contig, contig_idx (0-based header
    order), next_id (line_id of the next header, null for the last).

    The contig name is the first whitespace-delimited token after '>'. The
    header table has one row per contig, so ordering it is cheap.
    """
    h = lines.filter(is_header()).select(
        "line_id", F.regexp_extract(F.col("line"), r"^>\s*(\S*)", 1).alias("name")
    )
    order = Window.orderBy("line_id")
    h = h.withColumn("contig_idx", (F.row_number().over(order) - 1).cast("int")).withColumn(
        "next_id", F.lead("line_id").over(order)
    )
    same_name = Window.partitionBy("name")
    h = h.withColumn("_n", F.count(F.lit(1)).over(same_name))
    contig = (
        F.when(F.col("name") == "", F.raise_error(F.lit("FASTA header with no name")))
        .when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("duplicate contig name: "), F.col("name"))))
        .otherwise(F.col("name"))
    )
    return h.select("line_id", contig.alias("contig"), "contig_idx", "next_id")


LINE_BIN = 4096


def owned_lines(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Non-header lines with `hdr_id`, the line_id of the header that owns them.

    Each header owns the line ids up to the next header. Those spans are cut
    into bins of LINE_BIN line ids (a table of about contigs + lines / LINE_BIN
    rows, broadcast) and every line finds its span by an equi-join on its bin.
    Lines before the first header get hdr_id -1; if such a line holds any
    non-blank text, evaluating `bases` fails the job.
    """
    last = lines.agg(F.max("line_id").alias("_last"))
    spans = headers(lines, block_size).select("line_id", "next_id").crossJoin(last)
    spans = spans.select(
        F.col("line_id").alias("_h"),
        F.coalesce(F.col("next_id"), F.col("_last") + 1).alias("_nx"),
    ).withColumn("_bin", F.explode(F.sequence(F.expr(f"_h div {LINE_BIN}"), F.expr(f"(_nx - 1) div {LINE_BIN}"))))
    body = lines.filter(~is_header()).withColumn("_lbin", F.expr(f"line_id div {LINE_BIN}"))
    cond = (body["_lbin"] == spans["_bin"]) & (spans["_h"] < body["line_id"]) & (body["line_id"] < spans["_nx"])
    joined = body.join(F.broadcast(spans), cond, "left").withColumn("hdr_id", F.coalesce(F.col("_h"), F.lit(-1)))
    bases = F.when(
        (F.col("hdr_id") < 0) & (F.length(stripped()) > 0),
        F.raise_error(F.lit("FASTA text before the first header")),
    ).otherwise(stripped())
    return joined.select("line_id", "line", "hdr_id", bases.alias("bases"))


def reference_lines(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Sequence lines keyed by contig: contig, contig_idx, line_no, off, bases.

    line_no is the 0-based order of the (non-empty) line in its contig, off the
    number of bases of the contig in earlier lines.
    """
    hdr = headers(lines, block_size).drop("next_id")
    body = owned_lines(lines, block_size).filter(F.length("bases") > 0)
    keyed = body.join(F.broadcast(hdr.drop("next_id").withColumnRenamed("line_id", "hdr_id")), "hdr_id", "left")
    keyed = keyed.withColumn(
        "contig",
        F.when(F.col("contig").isNull(), F.raise_error(F.lit("FASTA text before the first header"))).otherwise(
            F.col("contig")
        ),
    )
    out = running_totals(
        keyed,
        "line_id",
        {"line_no": F.lit(1), "off": F.length("bases")},
        group_cols=["contig_idx"],
        block_size=block_size,
    )
    return out.select("contig", "contig_idx", "line_no", "off", "bases", "line_id")


def contig_lengths(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """contig, contig_idx, length: bases after white-space removal, 0 for empty contigs."""
    hdr = headers(lines, block_size).drop("next_id")
    per_header = owned_lines(lines, block_size).groupBy("hdr_id").agg(
        F.sum(F.length("bases")).alias("length")
    )
    return hdr.join(per_header, hdr["line_id"] == per_header["hdr_id"], "left").select(
        "contig", "contig_idx", F.coalesce(F.col("length"), F.lit(0)).cast("bigint").alias("length")
    )


def fasta_index(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """FASTA index (.fai) values per header line.

    The text is the lines in order, each followed by one newline byte.
    offset: byte just after the header line; length: characters after removing
    trailing CR/LF only; linebases: that count of the contig's first line where
    it is non-zero; linewidth: bytes of the contig's first line (newline
    included). Blank lines belong to the contig before them.
    """
    nbytes = (F.octet_length("line") + 1).cast("bigint")
    with_bytes = running_totals(lines, "line_id", {"byte_before": nbytes}, block_size=block_size)
    hdr = headers(lines, block_size).drop("next_id").join(
        with_bytes.select("line_id", (F.col("byte_before") + F.octet_length("line") + 1).alias("offset")),
        "line_id",
    )
    body = owned_lines(lines, block_size)
    chars = F.length(F.regexp_replace(F.col("line"), r"[\r\n]+$", ""))
    per_header = (
        body.withColumn("_chars", chars)
        .withColumn("_bytes", F.octet_length("line") + 1)
        .groupBy("hdr_id")
        .agg(
            F.sum("_chars").alias("length"),
            F.min_by("_chars", F.when(F.col("_chars") > 0, F.col("line_id"))).alias("linebases"),
            F.min_by("_bytes", F.col("line_id")).alias("linewidth"),
        )
    )
    out = hdr.join(per_header, hdr["line_id"] == per_header["hdr_id"], "left")
    return out.select(
        "contig",
        "contig_idx",
        F.coalesce(F.col("length"), F.lit(0)).cast("bigint").alias("length"),
        F.col("offset").cast("bigint").alias("offset"),
        F.coalesce(F.col("linebases"), F.lit(0)).cast("int").alias("linebases"),
        F.coalesce(F.col("linewidth"), F.lit(0)).cast("int").alias("linewidth"),
    )


def reference_chunks(lines: DataFrame, chunk: int = 4096, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """The genome as fixed-size pieces: contig, contig_idx, chunk (index),
    seq (bases [chunk*size, (chunk+1)*size) of the contig, case kept).

    Lines are cut at chunk edges and regrouped, so any position's base is one
    equi-join away: (contig, pos div size), then a substring.
    """
    ref = reference_lines(lines, block_size)
    ln = F.length("bases")
    pieces = ref.withColumn(
        "chunk", F.explode(F.sequence(F.expr(f"off div {chunk}"), F.expr(f"(off + length(bases) - 1) div {chunk}")))
    ).withColumn("_from", F.greatest(F.col("off"), F.col("chunk") * chunk)).withColumn(
        "_to", F.least(F.col("off") + ln, (F.col("chunk") + 1) * chunk)
    )
    pieces = pieces.select(
        "contig", "contig_idx", "chunk", "_from",
        F.substring(F.col("bases"), (F.col("_from") - F.col("off") + 1).cast("int"),
                    (F.col("_to") - F.col("_from")).cast("int")).alias("_piece"),
    )
    return pieces.groupBy("contig", "contig_idx", "chunk").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_from", "_piece"))), lambda x: x["_piece"]), ""
        ).alias("seq")
    )


def base_at(sites: DataFrame, chunks: DataFrame, chunk: int = 4096, out_col: str = "ref_base",
            pos_col: str = "pos") -> DataFrame:
    """Add the genome base (case kept) at (contig, pos) of each site row;
    null where the genome has no such position."""
    c = chunks.select(F.col("contig").alias("_cc"), F.col("chunk").alias("_ck"), F.col("seq").alias("_cs"))
    joined = sites.join(
        c, (sites["contig"] == c["_cc"]) & (F.col(pos_col) >= 0) & (F.expr(f"`{pos_col}` div {chunk}") == c["_ck"]), "left"
    )
    base = F.substring(F.col("_cs"), (F.col(pos_col) % chunk + 1).cast("int"), 1)
    return joined.withColumn(out_col, F.nullif(base, F.lit(""))).drop("_cc", "_ck", "_cs")
