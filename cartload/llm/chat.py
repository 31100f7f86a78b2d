"""Render conversations as training text, with round-trip validation against the source turns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.llm.documents import bind_once, text_or_empty

_BACKSLASH_ESCAPE = ("\\", r"\b")


@dataclass(frozen=True)
class ChatTemplate:
    r"""A chat template with the grammar `(start role separator text end "\n")*`.

    Rendered roles and texts never contain `start` or `end`, and roles never contain the separator.
    These are escaped as `\s`, `\e` and `\r`, and an ambiguous backslash as `\b`. A control string
    in the output is therefore always a real delimiter, even to a tokenizer unaware of the escapes.
    """

    start: str = "### "
    separator: str = ": "
    end: str = "</turn>"

    def __post_init__(self) -> None:
        if any(
            not delimiter or "\\" in delimiter
            for delimiter in (self.start, self.separator, self.end)
        ):
            raise ValueError("A control string may not be empty or hold a backslash.")

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of `role` and `text` structs, or null if malformed."""

        def parse_turns(parts: Column) -> Column:
            bodies = F.slice(parts, 1, F.size(parts) - 1)
            is_well_formed = (F.element_at(parts, -1) == "") & F.forall(
                bodies, self._is_turn
            )
            return F.when(is_well_formed, F.transform(bodies, self._read_turn))

        return bind_once(F.split(rendered, rf"\Q{self.end}\E\n"), parse_turns)

    def unescape(self, content: Column) -> Column:
        for raw, escaped in (*self._marks(is_role=True), _BACKSLASH_ESCAPE):
            content = F.replace(content, F.lit(escaped), F.lit(raw))
        return content

    def render(self, role: Column, text: Column) -> Column:
        """Render a turn's `header`, `content` and `footer` with the least escaping that round-trips.

        Tries no escaping first, then escaping control strings, then escaping backslashes as well.
        """

        def render_at_level(level: int) -> Column:
            escaped_role = self._escape(role, level, is_role=True)
            return F.struct(
                F.concat(F.lit(self.start), escaped_role, F.lit(self.separator)).alias(
                    "header"
                ),
                self._escape(text, level, is_role=False).alias("content"),
                F.lit(f"{self.end}\n").alias("footer"),
            )

        def keep_if_round_trips(turn: Column) -> Column:
            return F.when(
                self.parse(_concat_rendered_turn(turn))
                == F.array(_build_turn_struct(role, text)),
                turn,
            )

        return F.coalesce(
            *(
                bind_once(render_at_level(level), keep_if_round_trips)
                for level in (0, 1)
            ),
            render_at_level(2),
        )

    def _marks(self, is_role: bool) -> list[tuple[str, str]]:
        escapes = [(self.start, r"\s"), (self.end, r"\e")]
        return [*escapes, (self.separator, r"\r")] if is_role else escapes

    def _escape(self, content: Column, level: int, is_role: bool) -> Column:
        escapes = self._marks(is_role)
        for raw, escaped in ([], escapes, [_BACKSLASH_ESCAPE, *escapes])[level]:
            content = F.replace(content, F.lit(raw), F.lit(escaped))
        return content

    def _after_start(self, body: Column) -> Column:
        return F.substr(body, F.lit(len(self.start) + 1))

    def _is_turn(self, body: Column) -> Column:
        rest = self._after_start(body)
        has_unescaped_delimiter = rest.contains(self.start) | rest.contains(self.end)
        return (
            body.startswith(self.start)
            & rest.contains(self.separator)
            & ~has_unescaped_delimiter
        )

    def _read_turn(self, body: Column) -> Column:
        rest = self._after_start(body)
        text = F.substr(rest, F.instr(rest, self.separator) + len(self.separator))
        return _build_turn_struct(
            self.unescape(F.substring_index(rest, self.separator, 1)),
            self.unescape(text),
        )


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return each row's `conv_id`, `turn`, `role` and `text`, plus the `rendered` turn.

    There is no shuffle or aggregation, so this suits conversations too long for a single row. A
    null role or text is treated as empty, duplicate rows are kept, empty input gives empty output,
    and other columns are ignored.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    normalized_turns = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    return normalized_turns.withColumn(
        "rendered", template.render(F.col("role"), F.col("text"))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Return the `formatted` text of each `conv_id` and a `loss_mask` over `trained_role`'s texts.

    The mask is an array of spans, each with a zero-based `start` and a `length` in code points, and
    a `byte_start` and `byte_length` in UTF-8. Every conversation is re-parsed in full, and the job
    fails if one does not round-trip, which can only happen with an ambiguous template.

    Rows are ordered by `turn`, nulls last, then by role and text; duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other
    columns are ignored. Each conversation becomes a single value, so it must fit in a task's
    memory. Empty input gives empty output.
    """
    conversation_window = Window.partitionBy("conv_id")
    ordered_window = conversation_window.orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    rendered = F.col("rendered")

    def build_span_columns(length_fn, prefix: str) -> list[Column]:
        offset = F.coalesce(
            F.sum(length_fn(_concat_rendered_turn(rendered))).over(preceding_window),
            F.lit(0),
        )
        return [
            (offset + length_fn(rendered.header)).cast("int").alias(f"{prefix}start"),
            length_fn(rendered.content).alias(f"{prefix}length"),
        ]

    span = F.struct(
        *build_span_columns(F.length, ""), *build_span_columns(F.octet_length, "byte_")
    )
    part = F.struct(
        F.row_number().over(ordered_window).alias("place"),
        _build_turn_struct(F.col("role"), F.col("text")).alias("source"),
        _concat_rendered_turn(rendered).alias("text"),
        F.when(F.col("role") == trained_role, span).alias("span"),
    )
    formatted = F.array_join("parts.text", "")
    error_message = F.format_string(
        "Conversation %s does not read back as it was.", "conv_id"
    )
    return (
        render_turns(turns, template)
        .select("conv_id", part.alias("part"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .select(
            "conv_id",
            F.when(template.parse(formatted) == F.col("parts.source"), formatted)
            .otherwise(F.raise_error(error_message))
            .alias("formatted"),
            F.array_compact("parts.span").alias("loss_mask"),
        )
    )


def audit_formatted_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and digests of the turns and loss-masked text of formatted conversations.

    Only `formatted` and `loss_mask` are used, so the results can validate a stored training set
    against its source. `turns_sha256` covers each turn's role and text, each followed by a newline.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return conversations.withColumns(
        {
            "turns": template.parse(formatted),
            "trained": extract_masked_text(formatted, F.col("loss_mask"), template),
        }
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def extract_masked_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def concat_spans(utf8_bytes: Column) -> Column:
        contents = F.transform(
            loss_mask,
            lambda span: F.substring(
                utf8_bytes, span.byte_start + 1, span.byte_length
            ).cast("string"),
        )
        return F.array_join(F.transform(contents, template.unescape), "")

    return bind_once(formatted.cast("binary"), concat_spans)


def _build_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _concat_rendered_turn(rendered: Column) -> Column:
    return F.concat(rendered.header, rendered.content, rendered.footer)
