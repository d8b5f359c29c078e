"""Format multimodal conversations for training, using only built-in Spark functions.

A turn is serialized as ``<turn role="user">Look: <image n="1"/></turn>`` followed by a newline. ``&`` and ``<`` are
escaped as entities in text and roles, so content cannot be mistaken for a marker and unescaping is lossless.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    format_string,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    replace,
    row_number,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from brickbeta.operators.lookups import join_lookup
from brickbeta.operators.ordering import sort_into_blocks, with_running_sum
from brickbeta.storage.scratch import checkpoint

# A part's ``kind`` (text, image, audio or document) determines which of the other fields apply.
PART_SCHEMA = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_TURN_START = '<turn role="'
_ROLE_END = '">'
_TURN_END = "</turn>\n"
_TEXT_ENTITIES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ENTITIES = _TEXT_ENTITIES | {'"': "&quot;"}
# Approximate number of characters that a marker or placeholder adds to a segment.
_MARKER_CHARS = 32


def _escape(text: Column, entities: dict[str, str]) -> Column:
    # A truncated UTF-8 sequence would consume the start of the next marker and shift all later offsets.
    text = make_valid_utf8(coalesce(text, lit("")))
    for character, entity in entities.items():
        text = replace(text, lit(character), lit(entity))
    return text


def _unescape(text: Column) -> Column:
    for character, entity in reversed(_ROLE_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def piece(
    text: Column | None = None, kind: str | None = None, n_tokens: Column | None = None
) -> Column:
    """Build an output piece: either rendered ``text``, or the ``kind`` of a placeholder that expands to ``n_tokens``."""
    fields = {
        "text": (text, "string"),
        "kind": (kind, "string"),
        "n_tokens": (n_tokens, "bigint"),
    }
    return struct(
        *(
            lit(value).cast(type_name).alias(name)
            for name, (value, type_name) in fields.items()
        )
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts each kind of content part to an output piece. Override a ``visit_`` method to support another model.

    An image expands to one token per patch, audio to ``tokens_per_second`` and a document to ``tokens_per_page``. A
    missing or invalid size defaults to the minimum: one patch, one token or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's kind. Treat a null kind as text and an unknown kind as an attachment of unknown size."""
        kind = coalesce(part["kind"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(piece(kind="attachment"))
        )

    def visit_text(self, part: Column) -> Column:
        return piece(_escape(part["text"], _TEXT_ENTITIES))

    def visit_image(self, part: Column) -> Column:
        n_cols, n_rows = (
            greatest(ceil(part[dim] / self.patch_pixels), lit(1))
            for dim in ("width", "height")
        )
        return piece(kind="image", n_tokens=n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        fractional_tokens = (part["seconds"] * self.tokens_per_second).try_cast(
            "decimal(18, 6)"
        )
        return piece(kind="audio", n_tokens=greatest(ceil(fractional_tokens), lit(1)))

    def visit_document(self, part: Column) -> Column:
        n_pages = greatest(part["pages"].cast("bigint"), lit(1))
        return piece(kind="document", n_tokens=n_pages * self.tokens_per_page)


def text_parts(text: str = "text") -> Column:
    """Build the parts array for a text-only turn."""
    return array(struct(lit("text"), col(text), *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Flatten rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into one ``formatted`` text per conversation.

    ``loss_spans`` covers the text parts of ``loss_role``. ``attachments`` lists the ``number``, ``kind``, ``uri``,
    ``n_tokens`` and ``start`` of each placeholder in order, and ``attachment_tokens`` is their total token count.
    Offsets are zero-based, end-exclusive and measured in code points. A conversation longer than about
    ``segment_chars`` characters is split at turn boundaries into multiple rows, numbered by ``segment``, so that no
    single task has to hold all of it.

    Turns are not deduplicated. They are ordered by ``turn`` (nulls last), then by role and parts. A null role, text or
    parts array is treated as empty, and invalid UTF-8 is replaced. Rows with a null id form one conversation.
    Other columns are ignored.
    """
    turns = turns.select(
        "conv_id", "turn", "role", coalesce("parts", array()).alias("parts")
    )
    sort_keys = [asc_nulls_last("turn"), asc_nulls_last("role"), "parts"]
    segment_window = Window.partitionBy("conv_id", "segment")
    numbered_turns = _assign_segments(turns, sort_keys, segment_chars).withColumn(
        "place", row_number().over(segment_window.orderBy(*sort_keys))
    )

    running_window = segment_window.orderBy("place", "piece_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    pieces = _pieces(numbered_turns, visitor).withColumn(
        "number", count("kind").over(running_window)
    )
    pieces = pieces.withColumn(
        "text", coalesce("text", format_string('<%s n="%d"/>', "kind", "number"))
    )
    pieces = pieces.withColumn("end", F.sum(length("text")).over(running_window))
    pieces = pieces.withColumn("start", col("end") - length("text"))

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    is_loss_span = (
        col("is_said")
        & isnull("kind")
        & (col("role") == loss_role)
        & (col("text") != "")
    )
    return pieces.groupBy("conv_id", "segment").agg(
        array_join(collect_sorted(lit(True), "start", "text")["text"], "").alias(
            "formatted"
        ),
        collect_sorted(is_loss_span, "start", "end").alias("loss_spans"),
        collect_sorted(
            isnotnull("kind"), "number", "kind", "uri", "n_tokens", "start"
        ).alias("attachments"),
        zeroifnull(F.sum("n_tokens")).alias("attachment_tokens"),
    )


def _pieces(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Explode each turn into one row per marker or content part, numbered by ``piece_no``."""

    def render_part(part: Column) -> Column:
        return struct(
            visitor.visit(part).alias("piece"),
            part["uri"].alias("uri"),
            lit(True).alias("is_said"),
        )

    def render_marker(text: Column) -> Column:
        return array(
            struct(
                piece(text).alias("piece"),
                lit(None).alias("uri"),
                lit(False).alias("is_said"),
            )
        )

    opening_tag = concat(
        lit(_TURN_START), _escape(col("role"), _ROLE_ENTITIES), lit(_ROLE_END)
    )
    items = concat(
        render_marker(opening_tag),
        transform("parts", render_part),
        render_marker(lit(_TURN_END)),
    )
    exploded = turns.select(
        "conv_id",
        "segment",
        "place",
        "role",
        posexplode(items).alias("piece_no", "item"),
    )
    return exploded.select("*", "item.piece.*", "item.uri", "item.is_said").drop("item")


def _assign_segments(
    turns: DataFrame, sort_keys: list, segment_chars: int
) -> DataFrame:
    """Add each turn's ``segment``. Only oversized conversations need the range sort that splits them across tasks."""
    part_chars = transform(
        "parts", lambda part: coalesce(length(part["text"]), lit(0)) + _MARKER_CHARS
    )
    n_chars = aggregate(
        part_chars, lit(_MARKER_CHARS).cast("bigint"), lambda acc, n: acc + n
    )
    # Wrap the id in a struct to make the joins null-safe.
    sized_turns = turns.withColumns({"key": struct("conv_id"), "n_chars": n_chars})
    conversation_sizes = sized_turns.groupBy("key").agg(F.sum("n_chars").alias("total"))
    oversized_keys = checkpoint(
        conversation_sizes.filter(col("total") > segment_chars).select("key")
    )
    first_segment = lit(0).cast("bigint").alias("segment")
    if oversized_keys.isEmpty():
        return turns.select("*", first_segment)
    # Break ties by source partition id so the range sort can split even a large run of duplicate turns.
    oversized = join_lookup(sized_turns, oversized_keys, ["key"], "semi").withColumn(
        "task", spark_partition_id()
    )
    oversized = sort_into_blocks(oversized, ["conv_id", *sort_keys, "task"])
    oversized = with_running_sum(oversized, "n_chars", "end").withColumn(
        "start", col("end") - col("n_chars")
    )
    oversized = join_lookup(
        oversized, oversized.groupBy("key").agg(F.min("start").alias("origin")), ["key"]
    )
    segment = floor((col("start") - col("origin")) / segment_chars)
    within_limit = join_lookup(sized_turns, oversized_keys, ["key"], "anti")
    return within_limit.select(*turns.columns, first_segment).union(
        oversized.select(*turns.columns, segment)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn, leaving placeholders in the text."""

    def parse_turn(raw_turn: Column) -> Column:
        opening_tag = substring_index(raw_turn, _ROLE_END, 1)
        role = substr(opening_tag, lit(len(_TURN_START) + 1))
        text = substr(raw_turn, length(opening_tag) + len(_ROLE_END) + 1)
        return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return transform(array_remove(split(formatted, _TURN_END), ""), parse_turn)


def extract_spans(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span from a formatted conversation."""
    return transform(
        spans,
        lambda span: _unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
