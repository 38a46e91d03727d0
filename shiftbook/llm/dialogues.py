"""Training dialogues from the view of each participant.

A conversation between several parties is rendered once for every one of them:
that speaker's turns become the assistant's, which are to be learned, and all
others speak as named users.  Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", instructions: str = "system", start: str = "<|im_start|>",
                        end: str = "<|im_end|>") -> DataFrame:
    """One row for each turn of each participant's view of a conversation:
    (conversation_col, perspective, turn_col, speaker_col, segment, learned,
    mask_start, mask_length).

    A view's text is its segments in order of the turn.  A segment is
    ``<start>assistant`` or ``<start>user name=<speaker>``, a line feed, the text,
    ``end`` and a line feed; the speaker ``instructions`` is no participant and
    keeps its own role.  ``learned`` marks the participant's own turns, whose mask
    covers the text and ``end``, counted in characters of the segment; other
    turns have a mask of length 0.

    No conversation is gathered in one place, so its length does not matter.  A
    row that is there twice counts once.  A NULL text is empty; a turn without a
    speaker is a user without a name; a turn without a number sorts first; rows
    without a conversation are left out, and so are conversations without any
    participant.  ``start`` and ``end`` inside a text are broken by a blank after
    their first character, so that a text cannot pose as another speaker.  A name with
    blanks, quotes, backslashes or such marks is quoted, with a backslash before quotes and
    backslashes and inside marks, so different speakers keep different names."""
    turns = turns.select(F.col(conversation_col).alias("c"), F.col(turn_col).alias("t"), F.col(speaker_col).cast("string").alias("s"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("x")).where("c is not null").distinct()
    participants = turns.where(F.col("s") != instructions).select("c", F.col("s").alias("p")).distinct()
    text = F.col("x")
    for mark in (start, end):
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
    name = F.replace("s", F.lit("\\"), F.lit("\\\\"))
    for mark in (start, end):
        name = F.replace(name, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    quoted = F.concat(F.lit('"'), F.replace(F.replace(name, F.lit('"'), F.lit('\\"')), F.lit("\n"), F.lit("\\n")), F.lit('"'))
    name = F.when(F.col("s").rlike(r'[\s"\\]') | (name != F.col("s")) | (F.col("s") == ""), quoted).otherwise(name)
    own = F.coalesce(F.col("s") == F.col("p"), F.lit(False))
    head = F.concat(F.lit(start), F.when(own, "assistant").when(F.col("s") == instructions, instructions)
                    .when(F.col("s").isNull(), "user").otherwise(F.concat(F.lit("user name="), name)), F.lit("\n"))
    return (turns.withColumn("x", text).join(participants, "c")
            .select(F.col("c").alias(conversation_col), F.col("p").alias("perspective"), F.col("t").alias(turn_col),
                    F.col("s").alias(speaker_col), F.concat(head, "x", F.lit(end + "\n")).alias("segment"), own.alias("learned"),
                    F.char_length(head).alias("mask_start"),
                    F.when(own, F.char_length("x") + len(end)).otherwise(0).alias("mask_length")))


def render_dialogues(views: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", turns_in_part: int = 1000) -> DataFrame:
    """Whole texts of the views that ``rotate_perspectives`` returns, with their masks:
    (conversation_col, perspective, part, text, masks).

    ``masks`` lists (start, length) of what is to be learned, in characters of ``text``.  A
    dialogue is one text unless its turn numbers reach beyond ``turns_in_part``: each
    ``turns_in_part`` numbers make a ``part`` (from 0, -1 for turns without a number), and
    the parts in order are the dialogue.  So no task holds more than one part at once.
    Turns with the same number follow each other by their text."""
    number = F.coalesce(F.floor(F.col(turn_col) / turns_in_part), F.lit(-1)).cast("long")
    turn = F.struct(F.col(turn_col).alias("t"), "segment", "learned", "mask_start", "mask_length")
    parts = views.groupBy(conversation_col, "perspective", number.alias("part")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Where each turn begins is the length of those before it.
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("masks"))
    walked = F.aggregate("turns", none, lambda done, t: F.struct(
        (done["at"] + F.char_length(t["segment"])).alias("at"),
        F.when(t["learned"], F.concat(done["masks"], F.array(F.struct((done["at"] + t["mask_start"]).alias("start"), t["mask_length"].alias("length")))))
        .otherwise(done["masks"]).alias("masks")))
    return parts.select(conversation_col, "perspective", "part", F.array_join("turns.segment", "").alias("text"), walked["masks"].alias("masks"))
