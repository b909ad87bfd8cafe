"""Chat formatting by prefix-target expansion, using only Spark SQL functions.

Every assistant turn becomes one training example: all preceding turns are its context, and the
loss mask covers only its reply.

To avoid collecting an unbounded conversation in one task, turns are grouped into *parts* by turn
number range. An example has one row per part it spans, which is a single row for a typical
conversation. Parts that are oversized because of duplicate or null turn numbers are split further.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    last,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from rowtide.functions.columns import ColumnOrName, with_column_once
from rowtide.storage.workspace import stage, staged_result

_NULL_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start``, its role, a newline, its text, ``end`` and a newline.

    Control strings in the text are escaped with a backslash after their first character. Already
    escaped ones get an additional backslash, and all other text is unchanged. Roles are percent-encoded.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = (self.start, self.end)
        suffix_chars = set("".join(marker[1:] for marker in markers))
        if (
            min(map(len, markers)) < 2
            or "\\" in "".join(markers)
            or any(marker[0] in suffix_chars for marker in markers)
        ):
            raise ValueError(
                "control strings need a first character of their own, a second one, and no backslash"
            )

    def escape(self, text: ColumnOrName) -> Column:
        """Escape all control strings in ``text``."""
        return regexp_replace(text, self._at_markers(""), r"\\")

    def unescape(self, text: ColumnOrName) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, self._at_markers(r"\\"), "")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return concat(lit(self.start), url_encode(role), lit("\n"))

    def render(self, turn: Column) -> Column:
        """Render a struct of ``role`` and ``text`` as a formatted turn."""
        return concat(
            self.header(turn["role"]), self.escape(turn["text"]), lit(self.closing)
        )

    def parse(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into an array of turns, as structs of ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            header = substring_index(turn, "\n", 1)
            role = url_decode(substr(header, lit(len(self.start) + 1)))
            return struct(
                role.alias("role"),
                self.unescape(substr(turn, length(header) + 2)).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    @property
    def closing(self) -> str:
        """The terminator that follows a turn's text."""
        return self.end + "\n"

    def _at_markers(self, pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(marker[0])}){pattern}(?=\\*+{re.escape(marker[1:])})"
            for marker in (self.start, self.end)
        )


def expand_prefix_targets(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Expand rows of ``conv_id, turn, role, text`` into training examples.

    Returns ``conv_id, example_no, n_examples, part_no, text, loss_start, loss_chars``. Concatenating an
    example's texts in ``part_no`` order gives its full text. The loss mask covers ``loss_chars`` code
    points from ``loss_start`` and is empty except in the last part. All indices are zero-based. Turns
    after the last reply have no training target; ``keep_unanswered`` keeps them in an extra example
    with an empty mask.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    turns = _partition_turns(turns, turns_per_part)
    parts = turns.groupBy("part").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )

    def build_reply_metadata(turn: Column, position: Column) -> Column:
        reply = struct(
            (position + 1).alias("n_turns"),
            length(template.escape(turn["text"])).alias("n_chars"),
        )
        return when(turn["role"] == template.trained_role, reply)

    parts = parts.select(
        "part",
        transform("turns", lambda turn: template.render(turn)).alias("rendered"),
        array_compact(transform("turns", build_reply_metadata)).alias("replies"),
    ).join(_build_part_metadata(turns, template, keep_unanswered), "part")

    # Examples that end in this part use a prefix of it; all later examples use the entire part.
    examples = parts.withColumn(
        "example_no", explode(sequence("first_example", col("n_examples") - 1))
    )
    reply = get(
        "replies",
        least(col("example_no") - col("first_example"), size("replies")).cast("int"),
    )
    included_turns = F.slice(
        "rendered", 1, coalesce(reply["n_turns"], size("rendered"))
    )
    return with_column_once(examples, "text", array_join(included_turns, "")).select(
        "part.conv_id",
        "example_no",
        "n_examples",
        "part_no",
        "text",
        (
            length("text") - coalesce(reply["n_chars"] + len(template.closing), lit(0))
        ).alias("loss_start"),
        coalesce(reply["n_chars"], lit(0)).alias("loss_chars"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums for reconciling examples with their source conversations.

    Returns, per ``conv_id``: ``n_turns`` and ``turns_sha256`` of the last example, with each turn
    serialized as role, newline, text, newline; ``loss_chars`` and ``loss_sha256`` of all masked texts,
    unescaped and in order; and the total ``formatted_chars`` across its ``n_examples``. SHA-256 cannot
    be merged from partial results, so this check collects one copy of each conversation into a single row.
    """
    masked_text = template.unescape(
        substring("text", col("loss_start") + 1, "loss_chars")
    )
    is_last = col("example_no") == col("n_examples") - 1
    conversations = examples.groupBy("conv_id", "n_examples").agg(
        sort_array(collect_list(when(is_last, struct("part_no", "text"))))[
            "text"
        ].alias("parts"),
        sort_array(
            collect_list(
                when(
                    col("loss_chars") > 0,
                    struct("example_no", masked_text.alias("text")),
                )
            )
        )["text"].alias("replies"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    conversations = with_column_once(
        conversations, "turns", template.parse(array_join("parts", ""))
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length(array_join("replies", "")).cast("bigint").alias("loss_chars"),
        sha2(array_join("replies", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _partition_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``part, turn, role, text`` with at most ``turns_per_part`` rows per part. Parts sort in turn order."""
    turn_number = col("turn").cast("bigint")
    span = coalesce(
        call_function("div", turn_number, lit(turns_per_part)), lit(_NULL_TURN_SENTINEL)
    )
    turns = turns.select(
        struct(
            "conv_id", span.alias("span"), lit(0).cast("bigint").alias("piece")
        ).alias("part"),
        turn_number.alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    oversized_parts = turns.groupBy("part").count().where(col("count") > turns_per_part)
    if oversized_parts.isEmpty():
        return turns
    oversized_parts = stage(oversized_parts)
    reassigned_turns = _split_oversized_parts(
        turns.join(oversized_parts, "part", "left_semi"), turns_per_part
    )
    return turns.join(oversized_parts, "part", "left_anti").unionByName(
        reassigned_turns
    )


@staged_result
def _split_oversized_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    # Row IDs distribute even identical turns across tasks. Staging keeps the IDs stable on task retries.
    turns_with_ids = stage(turns.withColumn("row", monotonically_increasing_id()))
    piece_id = call_function("div", monotonically_increasing_id(), lit(turns_per_part))
    sorted_turns = turns_with_ids.orderBy(
        "part", "turn", "role", "text", "row"
    ).withColumn("piece", piece_id)
    return sorted_turns.select(
        col("part").withField("piece", col("piece")).alias("part"),
        "turn",
        "role",
        "text",
    )


def _build_part_metadata(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Return each used part's index, the first example that uses it, and its conversation's example count."""
    part_stats = turns.groupBy("part").agg(
        count_if(col("role") == template.trained_role).alias("n_replies"),
        (F.max(struct("turn", "role"))["role"] != template.trained_role).alias(
            "ends_open"
        ),
    )
    running_window = Window.partitionBy("part.conv_id").orderBy(
        "part.span", "part.piece"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_unanswered_example = last("ends_open").over(full_window) & lit(keep_unanswered)
    return part_stats.select(
        "part",
        (row_number().over(running_window) - 1).alias("part_no"),
        (F.sum("n_replies").over(running_window) - col("n_replies")).alias(
            "first_example"
        ),
        (
            F.sum("n_replies").over(full_window) + has_unanswered_example.cast("int")
        ).alias("n_examples"),
    ).where("first_example < n_examples")
