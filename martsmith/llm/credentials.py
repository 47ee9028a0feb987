"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

A long token is a finding on its own. A username, short password or hostname is not, because most
are harmless. These weak candidates are reported only when a complementary part occurs nearby in
the same scope, which is a paragraph or a ``[section]`` of a configuration file.

Offsets are zero-based code points with exclusive ends. Scanning shuffles only offsets, never text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.arrays import let
from martsmith.llm.corpus import row_key
from martsmith.operators.joins import lookup_join
from martsmith.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope_break"

# Maximum number of code points between two linked candidates.
MAX_GAP = 200


class CredentialRule(NamedTuple):
    """A ``value`` regex prefixed by ``lead``. The matched value must contain a ``check`` match."""

    name: str
    role: str
    weak: bool
    lead: str
    value: str
    check: str = ""

    @property
    def pattern(self) -> str:
        return f"{self.lead}({self.value})"


def _assignment_pattern(key_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?"""


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_USER_NAMES = "user(?:name|_?id)?|login|account(?:_?name)?|(?:client|app|key)_?id"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?+(?::[0-9]+)?(?!://)"
_URL_WORD = r"[^\s:/@]+"
_MIXED_ALPHANUMERIC = "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"

# Spans with the same start offset are listed in this order.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        False,
        _assignment_pattern(_SECRET_NAMES),
        "[A-Za-z0-9+/_.=-]+",
        ".{12}",
    ),
    CredentialRule("access", IDENTIFIER, False, "", "AKIA[A-Z0-9]{14,}"),
    CredentialRule("hex", SECRET, False, "", "[0-9a-f]{16,}"),
    CredentialRule(
        "password",
        SECRET,
        True,
        _assignment_pattern(f"{_SECRET_NAMES}|pwd"),
        r"""[^\s"',;]+""",
        ".{4}",
    ),
    CredentialRule("url_password", SECRET, True, f"://{_URL_WORD}:", r"[^\s/@]++(?=@)"),
    CredentialRule(
        "opaque",
        SECRET,
        True,
        "(?<![A-Za-z0-9+/_-])",
        "[A-Za-z0-9+/_-]{32,}=*",
        _MIXED_ALPHANUMERIC,
    ),
    CredentialRule(
        "user",
        IDENTIFIER,
        True,
        _assignment_pattern(_USER_NAMES),
        "[A-Za-z0-9_.@-]+",
        ".{2}",
    ),
    CredentialRule(
        "url_user", IDENTIFIER, True, "://", rf"{_URL_WORD}+(?=:[^\s/@]++@)"
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        True,
        _assignment_pattern("host(?:name)?|server|endpoint"),
        _HOST,
    ),
    CredentialRule("url_host", ENDPOINT, True, r"://(?:[^\s/@]++@)?", _HOST),
    CredentialRule(
        "scope_break", SCOPE_BREAK, True, "", r"\n[\x20\t\r]*+(?:\n|\[[\w .-]++\])"
    ),
)

# A text that contains none of a rule's substrings cannot match it, so the regex is skipped.
_PREFILTER_SUBSTRINGS = {
    "assign": [":", "="],
    "access": ["AKIA"],
    "password": [":", "="],
    "url_password": ["://"],
    "opaque": list("0123456789"),
}

_CHUNK_CHARS = 1024


def find_secret_spans(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` found in its text, sorted by start and rule.

    A span has a ``kind`` (the rule name), ``role``, ``start`` and ``end``, plus flags for whether
    the rule is ``weak`` and the span is ``linked`` to a complementary part. ``start`` is the offset
    of the value, and ``match_start`` that of its prefix, such as ``token=``. Each rule's matches
    are leftmost and non-overlapping, but spans from different rules may overlap. Null and empty
    texts have no spans. Duplicate rows and rows with null ids each get their own result. Other
    columns are ignored.
    """
    texts = docs.select(row_key().alias("key"), "text")
    fields = F.struct(
        "start", "kind_no", "end", "kind", "role", "weak", "linked", "match_start"
    )
    findings = (
        _detect_credentials(texts.filter(_may_contain_secret()), max_gap)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(fields)).alias("spans"))
    )
    spans = F.transform("spans", lambda span: span.dropFields("kind_no"))
    return lookup_join(texts.select("key"), findings, ["key"]).select(
        "key.doc_id", F.coalesce(spans, F.array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", max_gap: int = MAX_GAP
) -> DataFrame:
    """Mask the ``find_secret_spans`` findings in ``text``, merging adjacent or overlapping spans.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged. Only
    texts that may contain a finding are shuffled.
    """
    keyed_docs = docs.filter(_may_contain_secret()).select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    candidate_docs = materialize(keyed_docs)
    doc_window = Window.partitionBy("key").orderBy("start", "kind_no")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    unmasked_span = F.struct(
        F.coalesce("masked_to", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    starts_mask = F.col("masked_to").isNull() | (F.col("start") > F.col("masked_to"))
    unmasked_spans = (
        _detect_credentials(candidate_docs.select("key", "row.text"), max_gap)
        .withColumn("masked_to", prev_max_end)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.when(starts_mask, unmasked_span))).alias(
                "kept"
            ),
            F.max("end"),
        )
        .toDF("key", "kept", "tail")
    )
    text = F.col("row.text")
    segments = F.array_append(
        _extract_span_texts(text, F.col("kept")), F.substr(text, F.col("tail") + 1)
    )
    redacted_row = F.col("row").withField(
        "text", F.coalesce(F.array_join(segments, mask), text)
    )
    redacted_docs = (
        lookup_join(candidate_docs, unmasked_spans, ["key"])
        .select(redacted_row.alias("row"))
        .select("row.*")
    )
    return docs.filter(~_may_contain_secret()).union(redacted_docs)


def _may_contain_secret() -> Column:
    """Check whether ``text`` matches a strong rule or any secret rule, as every finding requires."""
    conditions = (
        _matches_rule(rule)
        for rule in CREDENTIAL_RULES
        if not rule.weak or rule.role == SECRET
    )
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def _matches_rule(rule: CredentialRule) -> Column:
    text = F.col("text")
    passes_prefilter = reduce(
        or_, map(text.contains, _PREFILTER_SUBSTRINGS.get(rule.name, [""]))
    )
    return passes_prefilter & text.rlike(rule.pattern)


def _detect_credentials(texts: DataFrame, max_gap: int) -> DataFrame:
    """Return all strong candidates, plus the weak candidates that are linked."""
    candidates = materialize(_find_candidates(texts))
    links = _find_linked_candidates(candidates, max_gap).withColumn(
        "linked", F.lit(True)
    )
    flagged = candidates.join(links, ["key", "kind_no", "start"], "left").fillna(
        False, "linked"
    )
    return flagged.filter(F.col("linked") | ~F.col("weak"))


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate, excluding weak candidates contained in a strong one."""
    matches = F.concat(
        *(_extract_matches(index, rule) for index, rule in enumerate(CREDENTIAL_RULES))
    )
    rule_window = Window.partitionBy("key", "kind_no").orderBy("match_no")
    doc_window = Window.partitionBy("key").orderBy("start", "kind_no")
    rule_columns = {
        column: F.lit([getattr(rule, field) for rule in CREDENTIAL_RULES])[
            F.col("kind_no")
        ]
        for column, field in (("kind", "name"), ("role", "role"), ("weak", "weak"))
    }
    is_break = F.col("role") == SCOPE_BREAK
    return (
        texts.select("key", F.inline(matches))
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum("advance").over(rule_window).cast("int"))
        .filter("passes")
        .withColumns({"start": F.col("end") - F.col("length"), **rule_columns})
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .withColumn("scope", F.count_if(is_break).over(doc_window))
        .withColumn(
            "strong_to", F.max(F.when(~F.col("weak"), F.col("end"))).over(doc_window)
        )
        .filter(
            ~is_break
            & (~F.col("weak") | (F.col("end") > F.coalesce("strong_to", F.lit(0))))
        )
        .select("key", "scope", "kind_no", "start", "end", "match_start", *rule_columns)
    )


def _extract_matches(rule_index: int, rule: CredentialRule) -> Column:
    """Return a rule's matches in ``text``, each with its end offset relative to the previous end.

    No built-in lists match offsets, but a running sum of match and gap lengths recovers them.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    raw_matches = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def build_match_struct(match: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("kind_no"),
            match_index.alias("match_no"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole"]).alias("match_length"),
            F.length(match["value"]).alias("length"),
            match["value"].rlike(rule.check).alias("passes"),
        )

    matches = F.transform(
        F.filter(raw_matches, lambda match: match["whole"].isNotNull()),
        build_match_struct,
    )
    return F.when(_matches_rule(rule), matches).otherwise(F.array())


def _find_linked_candidates(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Return candidates that form a secret/non-secret pair with another within ``max_gap``.

    The interval join runs as an equi-join on binned offsets, so a candidate is compared only with
    its neighbours, regardless of how many candidates the scope contains.
    """

    def explode_bins(alias: str, padding: int) -> DataFrame:
        start = F.col("start") - padding
        end = F.col("end") + padding
        bins = F.sequence(F.floor(start / (max_gap + 1)), F.floor(end / (max_gap + 1)))
        span = F.struct(
            "kind_no", "start", "end", (F.col("role") == SECRET).alias("is_secret")
        )
        return candidates.select(
            "key", "scope", F.explode(bins).alias("cell"), span.alias(alias)
        )

    left, right = F.col("own"), F.col("other")
    gap = F.greatest(right["start"] - left["end"], left["start"] - right["end"])
    return (
        explode_bins("own", max_gap)
        .join(explode_bins("other", 0), ["key", "scope", "cell"])
        .filter(gap.between(0, max_gap) & (left["is_secret"] != right["is_secret"]))
        .select("key", "own.kind_no", "own.start")
        .distinct()
    )


def _extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span.

    ``substr`` scans code points from the start on every call, so the text is chunked first.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first, last = (
            (span[field] / _CHUNK_CHARS).cast("int") for field in ("start", "end")
        )
        chunk_text = F.concat_ws(
            "", F.transform(F.sequence(first, last), lambda i: F.get(chunks, i))
        )
        return F.substr(
            chunk_text, span["start"] % _CHUNK_CHARS + 1, span["end"] - span["start"]
        )

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0),
        lambda chunks: F.transform(spans, lambda span: extract_span(chunks, span)),
    )
