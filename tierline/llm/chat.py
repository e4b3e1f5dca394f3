"""Format conversations as training text with a loss mask, using only native Spark expressions."""

from dataclasses import dataclass, replace
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.arrays import running
from tierline.llm.documents import evaluate_once, text_or_empty
from tierline.operators.joins import join_dimension
from tierline.operators.windows import SlicedWindow
from tierline.session import materialize

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")

# Group sorted turns into consecutive same-role blocks. Spark copies the accumulator at every step, so it stores
# only the indices where the role changes, and the texts are merged in the finish function.
_BLOCKS_SQL = """
    aggregate(
        sequence(1, size(turns)),
        array(0),
        (cuts, n) -> if(get(turns, n).role <=> turns[n - 1].role, cuts, array_append(cuts, n)),
        cuts -> transform(slice(cuts, 2, size(cuts)), (stop, n) -> named_struct(
            'role', turns[cuts[n]].role, 'texts', slice(turns, cuts[n] + 1, stop - cuts[n]).text)))"""

_LOSS_SPANS_SQL = f"""
    array_compact(zip_with(pieces, {running("transform(pieces, piece -> length(piece.text))")}, (piece, stop) ->
        if(piece.is_trained, named_struct('start', stop - length(piece.text), 'end', stop), NULL)))"""


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit turns. For example, `<|turn|>user<|text|>Hello<|more|>Anyone there?</s>` is two merged turns.

    Markers and `reserved` strings inside texts and roles are escaped by inserting `escape` after their first
    character, and `escape` itself is doubled. This prevents marker injection and makes parsing lossless.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    joiner: str = "<|more|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    escape: str = "␛"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        tail_chars = {c for text in self.controls for c in text[1:]}
        if len(self.escape) != 1 or self.escape in first_chars | tail_chars:
            raise ValueError(
                "The escape must be one character that is in no control string."
            )
        if min(map(len, self.controls)) < 2 or first_chars & tail_chars:
            raise ValueError(
                "A control string needs two characters, the first of which is inside none of them."
            )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may begin with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.role_end,
            self.joiner,
            self.turn_end,
            *self.reserved,
        )

    def escaped(self, text: Column) -> Column:
        def escape_control(text: Column, control: str) -> Column:
            return F.replace(
                text, F.lit(control), F.lit(control[0] + self.escape + control[1:])
            )

        return reduce(escape_control, (self.escape, *self.controls), text)

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, f"(?s){_escape_regex(self.escape)}(.)", "$1")

    def pieces(self, block: Column) -> Column:
        """Render a block of same-role turns as an ordered array of (`text`, `is_trained`) structs."""

        def make_piece(text: Column, is_trained: Column) -> Column:
            return F.struct(text.alias("text"), is_trained.alias("is_trained"))

        def render_turn(text: Column, index: Column) -> Column:
            header = F.concat(
                F.lit(self.turn_start),
                self.escaped(block["role"]),
                F.lit(self.role_end),
            )
            marker = F.when(index == 0, header).otherwise(self.joiner)
            return F.array(
                make_piece(marker, F.lit(False)),
                make_piece(self.escaped(text), block["role"] == self.trained_role),
            )

        return F.array_append(
            F.flatten(F.transform(block["texts"], render_turn)),
            make_piece(F.lit(self.turn_end), F.lit(False)),
        )

    def parsed(self, formatted: Column) -> Column:
        """Parse formatted text into its original (`role`, `text`) turns, reversing the merging and escaping."""

        def parse_block(block: Column) -> Column:
            role = self.unescaped(
                F.substr(
                    F.substring_index(block, self.role_end, 1),
                    F.lit(len(self.turn_start) + 1),
                )
            )
            texts = F.split(
                F.substring_index(block, self.role_end, -1), _escape_regex(self.joiner)
            )
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescaped(text).alias("text")
                ),
            )

        return F.flatten(
            F.transform(
                F.array_remove(F.split(formatted, _escape_regex(self.turn_end)), ""),
                parse_block,
            )
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 1024
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`) as `conv_id`, `part`, `n_parts`, `formatted`, `loss_spans`.

    `loss_spans` locates the trained role's texts in `formatted` as zero-based code point offsets, `start`
    (inclusive) and `end` (exclusive). Each conversation produces one row, unless it exceeds `turns_per_part`: it is
    then split into numbered parts that can be concatenated, so no task has to collect the whole conversation.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    normalized = turns.select(
        "conv_id",
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    return (
        _assign_parts(normalized, turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
        .withColumn(
            "pieces", F.flatten(F.transform(F.expr(_BLOCKS_SQL), template.pieces))
        )
        .selectExpr(
            "conv_id",
            "part",
            "n_parts",
            "array_join(pieces.text, '') formatted",
            f"{_LOSS_SPANS_SQL} loss_spans",
        )
    )


def compute_round_trip_digests(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse formatted conversations and compute counts and digests to reconcile against the source.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over each turn's role, newline, text and newline),
    `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans) and `formatted_chars`. SHA-256 digests
    of separate parts cannot be combined, so this audit does collect all parts of a long conversation in one task.
    """
    loss_texts = F.expr(
        "transform(loss_spans, span -> substr(formatted, span.start + 1, span.end - span.start))"
    )
    parsed_parts = (
        parts.select(
            "conv_id",
            "part",
            "n_parts",
            evaluate_once(formatted=F.col("formatted"), loss_spans=F.col("loss_spans")),
        )
        .withColumn("turns", template.parsed(F.col("formatted")))
        .select(
            "conv_id",
            "part",
            "n_parts",
            F.size("turns").cast("long").alias("n_turns"),
            F.expr(
                r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS transcript"
            ),
            template.unescaped(F.array_join(loss_texts, "")).alias("loss_text"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
    reassembled = (
        parsed_parts.where("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            *(
                F.expr(
                    f"array_join(sort_array(collect_list(struct(part, {name}))).{name}, '') AS {name}"
                )
                for name in ("transcript", "loss_text")
            ),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
    return reassembled.unionByName(
        parsed_parts.where("n_parts = 1").drop("part", "n_parts")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and `n_parts`. Only turns in long conversations are ranked, using a sliced window."""
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.withColumn("conversation", F.struct("conv_id"))
    part_counts = turns.groupBy("conversation").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    long_conversations = materialize(part_counts.where("n_parts > 1"))
    if long_conversations.isEmpty():
        return turns.withColumns(single_part_cols)
    joined = join_dimension(turns, long_conversations, ["conversation"])
    multipart_turns = joined.where("n_parts IS NOT NULL")
    window = replace(
        SlicedWindow.sampled(multipart_turns, ["conv_id"], _TURN_ORDER[:2]),
        order=_TURN_ORDER,
    )
    ranked = window.ranks(multipart_turns, _TURN_ORDER[:2]).withColumn(
        "part", F.expr(f"(row_number - 1) div {turns_per_part}")
    )
    return (
        joined.where("n_parts IS NULL")
        .withColumns(single_part_cols)
        .unionByName(ranked, allowMissingColumns=True)
    )


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
