r"""Format conversations as round-trip validated training texts with a loss mask, using only Spark expressions.

The grammar is::

    conversation = turn*
    turn         = "<|im_start|>" role "\n" content "<|im_end|>" "\n"

Roles are URL-encoded. Content must not contain special tokens of the form ``<|name|>``; the parser
unescapes ``<\|name|>`` to that string and treats additional backslashes as literals. Each turn is first
rendered unescaped, then escaped one level at a time until it parses back unchanged. Turns are
parsed independently, so a conversation round-trips whenever all of its turns do.
"""

from __future__ import annotations

import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.columns import let, prefix_scan

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_SPECIAL_TOKEN_SUFFIX = r"\|[A-Za-z0-9_]++\|>"
_TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# One pattern per escaping level: the first matches special tokens, the second also those that already look escaped.
_ESCAPE_PATTERNS = (
    rf"<(?={_SPECIAL_TOKEN_SUFFIX})",
    rf"<(?=\\*+{_SPECIAL_TOKEN_SUFFIX})",
)


def unescape(content: Column) -> Column:
    return F.when(
        content.contains("<\\"),
        F.regexp_replace(content, rf"<\\(?=\\*+{_SPECIAL_TOKEN_SUFFIX})", "<"),
    ).otherwise(content)


def _render_turn_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def render_turn(role: Column, content: Column) -> Column:
    return F.concat(_render_turn_header(role), content, F.lit(TURN_END))


def parse_turns(formatted: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn. Return null if ``formatted`` doesn't match the grammar."""

    def parse_turn(segment: Column) -> Column:
        def validate_and_decode(role: Column, content: Column) -> Column:
            is_well_formed = segment == F.concat(
                role, F.lit("\n"), content, F.lit(TURN_END)
            )
            has_no_special_tokens = ~content.contains("<|") | ~content.rlike(
                f"<{_SPECIAL_TOKEN_SUFFIX}"
            )
            decoded_role = F.when(~role.contains("<"), F.try_url_decode(role))
            return F.when(
                is_well_formed & has_no_special_tokens & decoded_role.isNotNull(),
                F.struct(decoded_role, unescape(content)),
            )

        def extract_content(role: Column) -> Column:
            return F.substring(
                segment,
                F.length(role) + 2,
                F.length(segment) - F.length(role) - 1 - len(TURN_END),
            )

        return let(
            F.substring_index(segment, "\n", 1),
            lambda role: let(
                extract_content(role), lambda text: validate_and_decode(role, text)
            ),
        )

    def parse_segments(segments: Column) -> Column:
        turns = F.transform(F.slice(segments, 2, F.size(segments)), parse_turn)
        return let(
            turns,
            lambda parsed: F.when(
                (segments[0] == "") & F.forall(parsed, F.isnotnull), parsed
            ),
        )

    return let(F.split(formatted, re.escape(TURN_START)), parse_segments).cast(
        _TURNS_SCHEMA
    )


def escape_for_round_trip(role: Column, text: Column) -> Column:
    """Return the least-escaped content that parses back to the original turn. Fail the job if there is none."""

    def check_round_trip(content: Column) -> Column:
        return F.when(
            parse_turns(render_turn(role, content))
            == F.array(F.struct(role, text)).cast(_TURNS_SCHEMA),
            content,
        )

    candidates = [
        text,
        *(F.regexp_replace(text, pattern, r"<\\") for pattern in _ESCAPE_PATTERNS),
    ]
    error = F.raise_error(
        F.lit("A turn can't be escaped so that it reads back unchanged")
    )
    return F.coalesce(
        *(let(candidate, check_round_trip) for candidate in candidates), error
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the training target text covered by ``loss_spans``, unescaped and concatenated."""
    span_texts = F.transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(span_texts, unescape), "")


def format_conversations(
    turns_df: DataFrame,
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format turns into rows of ``conv_id``, ``part``, ``formatted``, ``loss_spans`` and ``n_escaped``.

    Each row is one conversation or, for long conversations, one ``part`` covering ``turns_per_part`` turn numbers.
    Concatenating the parts in order, nulls last, gives the full conversation. ``loss_spans`` holds the ``start``
    and exclusive ``end`` offsets, in code points, of the content of each turn whose role is in ``trained_roles``.

    Null roles and texts become empty strings. Turns are sorted by number (nulls last), role and content, and are
    not deduplicated. Rows with a null ``conv_id`` form one separate conversation. Other columns are not read.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    escaped_df = turns_df.select("conv_id", "turn", role, text).withColumn(
        "content", escape_for_round_trip(F.col("role"), F.col("text"))
    )
    parts_df = escaped_df.groupBy(
        "conv_id", F.expr(f"turn DIV {turns_per_part} AS part")
    ).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "content"))).alias(
            "turns"
        ),
        F.count_if(F.col("content") != F.col("text")).alias("n_escaped"),
    )
    rendered_turns = F.transform(
        "turns", lambda turn: render_turn(turn["role"], turn["content"])
    )

    def build_loss_spans(end_offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            end = end_offsets[index] - len(TURN_END)
            span = F.struct(
                (end - F.length(turn["content"])).alias("start"), end.alias("end")
            )
            return F.when(turn["role"].isin(*trained_roles), span)

        return F.array_compact(F.transform("turns", build_span))

    return parts_df.withColumn("rendered", rendered_turns).select(
        "conv_id",
        "part",
        F.array_join("rendered", "").alias("formatted"),
        let(
            prefix_scan(F.transform("rendered", F.length), operator.add),
            build_loss_spans,
        ).alias("loss_spans"),
        "n_escaped",
    )
