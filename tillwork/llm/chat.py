"""Render conversations as training text with round-trip validation, using only Spark expressions.

A message containing the template's markers could be parsed as a separate turn. To prevent this, each transcript is
parsed back, compared with its source, and re-rendered with stronger escaping until the two are identical.
Escaping inserts a backslash after a marker's first character: ``</s>`` becomes ``<\\/s>``.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.expressions import let, regex_matches, cumulative_sums
from tillwork.llm.subsets import split_hot_keys
from tillwork.operators.ordering import with_running_totals

MAX_TURNS = 1000
TRAINED_ROLE = "assistant"
# Regex quantifiers for how many backslashes a marker may already have and still be escaped. Level 0 escapes nothing,
# level 1 escapes bare markers, and level 2 also escapes those that look escaped and would lose a backslash on parsing.
ESCAPE_LEVELS = (None, "{0}", "*+")


@dataclass(frozen=True)
class ChatTemplate:
    """A transcript format: the ``begin`` marker followed by the turns.

    ``roles`` maps a role to its opening and closing markers. Any other role is written by name, using the three
    ``named`` markers: before the role name, before the text and after the text.
    """

    begin: str
    named: tuple[str, str, str]
    roles: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def __post_init__(self):
        prefixes = [self.named[0], *(prefix for prefix, _ in self.roles.values())]
        if len(set(prefixes)) < len(prefixes) or any(
            len(marker) < 2 or "\\" in marker for marker in self.markers
        ):
            raise ValueError(
                "Markers need two characters or more and no backslash, and each role an opener of its own"
            )
        for left, right in product(self.markers, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(
                    f"The markers {left!r} and {right!r} can overlap, so a transcript would be ambiguous"
                )

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        return sorted(
            {
                self.begin,
                *self.named,
                *(marker for pair in self.roles.values() for marker in pair),
            }
        )

    def render(self, turns: Column, escape_level: int) -> Column:
        """Render an array of (role, text) structs as a transcript."""

        def escape(text: Column) -> Column:
            quantifier = ESCAPE_LEVELS[escape_level]
            return (
                F.regexp_replace(text, self._marker_start(quantifier), r"$1\\")
                if quantifier
                else text
            )

        def render_turn(turn: Column) -> Column:
            role, text = turn["role"], escape(turn["text"])
            cases = [
                F.when(role == name, F.concat(F.lit(a), text, F.lit(b)))
                for name, (a, b) in self.roles.items()
            ]
            prefix, separator, suffix = map(F.lit, self.named)
            return F.coalesce(
                *cases, F.concat(prefix, escape(role), separator, text, suffix)
            )

        return F.concat(
            F.lit(self.begin), F.array_join(F.transform(turns, render_turn), "")
        )

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into an array of (role, text, start, end) structs, or null if it is malformed.

        The text is unescaped. Start and end are zero-based code point offsets of the escaped text, end exclusive.
        """

        def parse_turns(matches: Column) -> Column:
            ends = cumulative_sums(F.transform(matches, lambda match: F.length(match)))
            turns = F.zip_with(
                matches,
                ends,
                lambda match, end: self._read_turn(match, end + len(self.begin)),
            )
            return F.when(
                F.concat(F.lit(self.begin), F.array_join(matches, "")) == transcript,
                turns,
            )

        return let(
            regex_matches(
                F.substr(transcript, F.lit(len(self.begin) + 1)), self._turn_pattern()
            ),
            parse_turns,
        )

    def unescape(self, text: Column) -> Column:
        """Remove one backslash from every escaped marker."""
        unescaped = F.regexp_replace(text, self._marker_start("++") + r"\\", "$1")
        return F.when(text.contains("\\"), unescaped).otherwise(text)

    def _marker_start(self, quantifier: str) -> str:
        patterns = (
            rf"{re.escape(marker[0])}(?=\\{quantifier}{re.escape(marker[1:])})"
            for marker in self.markers
        )
        return f"(?=[{self._initials()}])({'|'.join(patterns)})"

    def _initials(self) -> str:
        return re.escape("".join(sorted({marker[0] for marker in self.markers})))

    def _turn_pattern(self) -> str:
        """Build the anchored regex for the next turn. Content is possessive and stops at markers to avoid ambiguity."""
        first_chars = self._initials()
        content = f"(?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, self.markers))})[{first_chars}])*+"
        patterns = (
            content.join(map(re.escape, markers))
            for markers in (*self.roles.values(), self.named)
        )
        return rf"\G(?:{'|'.join(patterns)})"

    def _read_turn(self, match: Column, end: Column) -> Column:
        def build_turn(role: Column, header_len: Column, suffix: str) -> Column:
            length = F.length(match) - header_len - len(suffix)
            text = let(F.substr(match, header_len + 1, length), self.unescape)
            stop = end - len(suffix)
            return F.struct(
                role.alias("role"),
                text.alias("text"),
                (stop - length).alias("start"),
                stop.alias("end"),
            )

        cases = [
            F.when(match.startswith(a), build_turn(F.lit(name), F.lit(len(a)), b))
            for name, (a, b) in self.roles.items()
        ]
        prefix, separator, suffix = self.named
        header = F.substring_index(match, separator, 1)
        role = self.unescape(F.substr(header, F.lit(len(prefix) + 1)))
        return F.coalesce(
            *cases, build_turn(role, F.length(header) + len(separator), suffix)
        )


INSTRUCT = ChatTemplate(
    begin="<s>",
    named=("[ROLE]", "[/ROLE]", "[/TURN]"),
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as one transcript per conversation.

    Returns ``conv_id``, ``part``, the ``formatted`` text, the ``loss_spans`` of the assistant messages (zero-based code
    point offsets, end exclusive), and the ``escape_level`` needed to round-trip. Conversations longer than
    ``max_turns`` are split into parts numbered from 0, so no task has to hold a very large conversation in memory.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns. Null
    roles and texts become empty strings, rows with a null ``conv_id`` form one conversation, and other columns are
    ignored.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    df = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), *sort_cols[1:]
    ).fillna("", ["role", "text"])
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
    short_convs, long_convs = split_hot_keys(df, "conv_id", max_turns)
    grouped = (
        short_convs.groupBy("conv_id")
        .agg(sorted_turns)
        .withColumn("part", F.lit(0).cast("bigint"))
    )
    if long_convs is not None:
        long_convs = long_convs.withColumn("arrival", F.monotonically_increasing_id())
        numbered = with_running_totals(
            long_convs,
            [*sort_cols, "arrival"],
            {"number": F.lit(1)},
            within=["conv_id"],
        )
        part = F.floor((F.col("number") - 1) / max_turns).alias("part")
        grouped = grouped.unionByName(
            numbered.groupBy("conv_id", part).agg(sorted_turns)
        )

    attempts = [
        _render_if_round_trips(F.col("turns"), template, level)
        for level in range(len(ESCAPE_LEVELS))
    ]
    failure = F.raise_error(
        F.format_string("Conversation %s doesn't survive its template", "conv_id")
    )
    return grouped.select(
        "conv_id", "part", F.inline(F.array(F.coalesce(*attempts, failure)))
    )


def extract_trained_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return let(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"]),
            template.unescape,
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _render_if_round_trips(turns: Column, template: ChatTemplate, level: int) -> Column:
    """Render at the given escape level. Return the result if it parses back to ``turns``, otherwise null."""

    def verify(formatted: Column, parsed: Column) -> Column:
        trained_turns = F.filter(parsed, lambda turn: turn["role"] == TRAINED_ROLE)
        spans = F.transform(trained_turns, lambda turn: turn.dropFields("role", "text"))
        result = F.struct(
            formatted.alias("formatted"),
            spans.alias("loss_spans"),
            F.lit(level).alias("escape_level"),
        )
        return F.when(
            (parsed["role"] == turns["role"]) & (parsed["text"] == turns["text"]),
            result,
        )

    return let(
        template.render(turns, level),
        lambda text: let(template.parse(text), lambda parsed: verify(text, parsed)),
    )
