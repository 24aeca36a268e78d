"""Detect secrets in text and link the components of a credential, using only DataFrame functions.

A credential has up to three components: an identifier, a secret and an endpoint. High-confidence matches
are reported on their own. Weak matches, such as a short password, a random-looking token or a URL, are too
common for that and are reported only near a complementary component in the same paragraph or section.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import join_lookup
from blotter.storage import cut_lineage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BORDER = "border"

# Maximum number of characters between two linked components.
MAX_LINK_DISTANCE = 200

PLACEHOLDER = "[REDACTED]"


class CredentialPattern(NamedTuple):
    """A detection rule. A match needs a nearby complementary match unless it also satisfies the ``alone`` regex."""

    name: str
    role: str
    pattern: str
    alone: str | None = None


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_UNQUOTED_VALUE = r"""[^\s"'<>;,]+"""

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE_CHAR}+",
        rf"^\w+{_ASSIGNMENT}{_VALUE_CHAR}{{6}}",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", "^"),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}", "^"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:(?:user|account)(?:_?name)?|login|client_?id|uid){_ASSIGNMENT}{_UNQUOTED_VALUE}",
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        rf"(?i)(?<![a-z])(?:pwd|pass|passphrase|pin|auth){_ASSIGNMENT}{_UNQUOTED_VALUE}",
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}})(?={_TOKEN_CHAR}*\d)(?={_TOKEN_CHAR}*[A-Z])(?={_TOKEN_CHAR}*[a-z]){_TOKEN_CHAR}+={{0,2}}",
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z0-9])(?:(?:[a-z][a-z0-9+]{{1,15}}://|(?:host|server|endpoint){_ASSIGNMENT}){_UNQUOTED_VALUE}"
        r"|\d{1,3}(?:\.\d{1,3}){3}:\d{2,5})",
    ),
    # A blank line or a section header such as "[staging]" starts a new scope.
    CredentialPattern("border", BORDER, r"\n[ \t\r]*(?:\n|\[[\w .-]{1,80}\])"),
)

# Every credential component satisfies this cheap prefilter, so other texts can be skipped. A single character
# range is much faster to test than the exact character set of a key.
PREFILTER_SQL = (
    "contains(text, ':') OR contains(text, '=') OR text RLIKE '(?<![+-z])[+-z]{20}'"
)

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, linked: boolean>>"


def find_secrets(docs_df: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of the secrets found anywhere in its ``text``.

    Spans are sorted by start offset, then by their order in ``CREDENTIAL_PATTERNS``. Each has a ``kind``,
    ``start`` and ``end`` (code point offsets, end exclusive), and is ``linked`` if it is reported only because
    of a complementary match. Only spans of different kinds can overlap. Null or empty text has no spans.
    Every input row produces one output row, including duplicates and rows with a null ID. Extra columns are
    ignored, and empty input gives empty output.
    """
    return _with_spans(docs_df.select("doc_id", "text"), reach).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs_df: DataFrame, placeholder: str = PLACEHOLDER, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each span that ``find_secrets`` detects in ``text`` with ``placeholder``, merging overlapping spans.

    All other columns and texts are unchanged, including nulls. In texts with spans, invalid UTF-8 becomes U+FFFD.
    """
    text = F.col("row.text").cast("string")
    redacted = F.when(F.size("spans") > 0, _redact_spans(text, placeholder)).otherwise(
        text
    )
    return (
        _with_spans(docs_df, reach)
        .select(F.col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )


def _redact_spans(text: Column, placeholder: str) -> Column:
    """Replace the ``spans`` in a text with ``placeholder``, in time linear in the text length.

    Each UTF-8 substring scans from the start of the string, which is prohibitively slow on a credential dump.
    Instead, the text is encoded once as fixed-width UTF-32 and sliced by byte offset.
    """

    def redact_utf32(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a space so that a leading U+FEFF is not decoded as a byte order mark.
            padded = F.concat(
                F.lit(" ".encode("utf-32-be")),
                F.substring(encoded, 4 * start + 1, 4 * (end - start)),
            )
            return F.substr(F.decode(padded, "UTF-32"), F.lit(2))

        def redact_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get("covered", index - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(placeholder)),
            )

        suffix = slice_text(
            F.try_element_at("covered", F.lit(-1)), F.shiftright(F.length(encoded), 2)
        )
        return F.concat_ws("", F.transform("spans", redact_span), suffix)

    return F.get(
        F.transform(F.array(F.encode(F.make_valid_utf8(text), "UTF-32")), redact_utf32),
        0,
    )


def _with_spans(docs_df: DataFrame, reach: int) -> DataFrame:
    """Return each input ``row`` with its ``spans`` and ``covered``, the running maximum of the span end offsets."""
    if reach < 1:
        raise ValueError("the reach must be positive")
    keyed_df = docs_df.select(
        F.xxhash64("doc_id", "text").alias("doc"), F.struct("*").alias("row")
    )
    matches_df = cut_lineage(
        _extract_matches(
            keyed_df.select("doc", F.col("row.text").cast("string").alias("text"))
        )
    )
    findings_df = matches_df.filter("alone").unionByName(
        _find_linked_matches(matches_df, reach)
    )

    running_window = Window.partitionBy("doc").orderBy("start", "rank")
    span = F.struct(
        _pattern_attribute("name").alias("kind"),
        "start",
        "end",
        (~F.col("alone")).alias("linked"),
    ).alias("span")
    entries_df = findings_df.select(
        "doc",
        F.struct(
            "start", "rank", span, F.max("end").over(running_window).alias("end")
        ).alias("e"),
    )
    spans_df = entries_df.groupBy("doc").agg(
        F.sort_array(F.collect_list("e")).alias("found")
    )
    spans_df = cut_lineage(
        spans_df.selectExpr("doc", "found.span AS spans", "found.end AS covered")
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return join_lookup(keyed_df, spans_df, ["doc"], "left").select(
        "row", spans.alias("spans"), "covered"
    )


def _pattern_attribute(field: str) -> Column:
    return F.get(
        F.lit([getattr(pattern, field) for pattern in CREDENTIAL_PATTERNS]), "rank"
    )


def _match_lengths(kind: CredentialPattern) -> Column:
    """Return each match's length and its gap from the previous match. Their cumulative sum gives the offsets."""
    matches = F.regexp_extract_all("text", F.lit(kind.pattern), 0)

    def build_match_struct(match: Column, gap: Column) -> Column:
        is_standalone = match.rlike(kind.alone) if kind.alone else F.lit(False)
        return F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            is_standalone.alias("alone"),
        )

    return F.when(
        F.col("text").rlike(kind.pattern),
        F.zip_with(matches, F.split("text", kind.pattern), build_match_struct),
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return one row per match with its offsets, role and scope, without shuffling the text."""
    pattern_matches = F.posexplode(
        F.array(*map(_match_lengths, CREDENTIAL_PATTERNS))
    ).alias("rank", "matches")
    matches_df = texts.filter(PREFILTER_SQL).select("doc", pattern_matches)
    matches_df = matches_df.select(
        "doc", "rank", F.posexplode("matches").alias("number", "match")
    )
    matches_df = (
        matches_df.select("doc", "rank", "number", "match.*")
        .filter("length IS NOT NULL")
        .distinct()
    )

    pattern_window = Window.partitionBy("doc", "rank").orderBy("number")
    offsets_df = matches_df.repartition("doc").withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(pattern_window)
    )
    offsets_df = offsets_df.withColumns(
        {"start": F.col("end") - F.col("length"), "role": _pattern_attribute("role")}
    )
    scope = F.count_if(F.col("role") == BORDER).over(
        Window.partitionBy("doc").orderBy("start")
    )
    scoped_df = offsets_df.select(
        "doc", scope.alias("scope"), "rank", "role", "start", "end", "alone"
    )
    return scoped_df.filter(F.col("role") != BORDER)


def _find_linked_matches(matches_df: DataFrame, reach: int) -> DataFrame:
    """Return weak matches that form a secret/non-secret pair with another match within ``reach`` characters.

    The range join is implemented as an equi-join on bins of width ``reach``, which bounds the work
    per match even in a dump of a million credentials.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins_sql = f"sequence(greatest(start - {margin}, 0) DIV {reach}, (end + {margin}) DIV {reach})"
        return df.withColumn("cell", F.explode(F.expr(bins_sql)))

    join_condition = F.expr(
        f"""
        weak.doc = other.doc AND weak.scope = other.scope AND weak.cell = other.cell
        AND (weak.role = '{SECRET}') <> (other.role = '{SECRET}')
        AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {reach}"""
    )
    weak_df = explode_bins(matches_df.filter("NOT alone"), reach).alias("weak")
    return (
        weak_df.join(
            explode_bins(matches_df, 0).alias("other"), join_condition, "left_semi"
        )
        .drop("cell")
        .distinct()
    )
