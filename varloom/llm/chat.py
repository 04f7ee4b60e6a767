r"""Chat transcripts rebuilt from event logs and formatted for training.

A log row is an event of one conversation, in the order of `seq`:
`message` begins the message at place `turn` with a role and a text, `delta`
adds text to it, `edit` gives it a new text, `regenerate` empties it. After an
edit or a regeneration, the messages that stood behind it are gone until they
begin anew.

A formatted turn is `<s>role`, a line feed, the text and `</s>`. Control strings
inside texts (<s>, </s>, [INST], [/INST]) get a backslash after their first
character, and backslashes are doubled, so that texts can't end a turn and can
be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNED = "assistant"


def escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])(?=/?(?:s>|INST\]))", r"$1\\")


def unescaped(text: Column) -> Column:
    opened = F.regexp_replace(text, r"([<\[])\\(?=/?(?:s>|INST\]))", "$1")
    return F.replace(opened, F.lit("\\\\"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """conv_id, turn, role, text of the messages that a log ends with.

    events: conv_id, seq, kind, turn, role, text. Null texts add nothing; a
    message that only has deltas begins with the first; equal seq within a
    message are taken in the order of their texts.
    """
    begins = F.col("kind").isin("message", "edit", "regenerate")
    drops = F.col("kind").isin("edit", "regenerate")
    folded = events.groupBy("conv_id", "turn").agg(
        F.coalesce(F.max(F.when(begins, F.col("seq"))), F.min("seq")).alias("begun"),
        F.max(F.when(drops, F.col("seq"))).alias("dropped"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("parts"))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    alive = folded.withColumn("cut", F.max("dropped").over(earlier)).where("cut is null or cut < begun")
    last = F.filter("parts", lambda p: p["seq"] >= F.col("begun"))
    return alive.select("conv_id", "turn", "role", F.array_join(F.transform(last, lambda p: p["text"]), "").alias("text"))


def formatted(messages: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_mask of each conversation.

    loss_mask has, for each turn, how many of its characters to skip and how
    many after them to learn: the text of an assistant turn, else none.
    """
    head = F.concat(F.lit("<s>"), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    turns = messages.select("conv_id", "turn", head.alias("head"), text.alias("text"), F.coalesce(F.col("role") == LEARNED, F.lit(False)).alias("learn"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "head", "text", "learn"))).alias("turns"))
    return rows.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit("</s>"))), "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(
            F.length(t["head"]).alias("skip"), F.when(t["learn"], F.length(t["text"])).otherwise(0).alias("take"))).alias("loss_mask"))


def read_back(chats: DataFrame) -> DataFrame:
    """conv_id, turns (role, text) and learned (the texts under the loss mask), from formatted chats."""
    parts = F.split("formatted", "</s>", -1)
    whole = chats.withColumn("parts", F.slice(parts, F.lit(1), F.size(parts) - 1))
    role = lambda p: F.url_decode(F.substring_index(F.substring(p, 4, 1 << 30), "\n", 1))
    text = lambda p: unescaped(F.regexp_replace(p, r"^[^\n]*\n", ""))
    masked = F.zip_with("parts", "loss_mask", lambda p, m: unescaped(F.substring(p, m["skip"] + 1, m["take"])))
    return whole.select("conv_id", "formatted", F.transform("parts", lambda p: F.struct(role(p).alias("role"), text(p).alias("text"))).alias("turns"),
                        masked.alias("learned"))


def transcripts(events: DataFrame) -> DataFrame:
    """Digests of each conversation, taken from its formatted form."""
    read = read_back(formatted(final_messages(events)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
