"""Detect secret spans in text. The first pass fits the randomness test thresholds and the second applies them.

Text is never shuffled, and secrets are never written to temporary storage.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.sql import Sql, literal
from riskloom.llm.corpus import TEXT_EXPR, transform_preserving_columns, select_texts
from riskloom.llm.expressions import let, array_cumsum
from riskloom.llm.secrets.battery import RandomnessThresholds, score_randomness


class SecretPattern(NamedTuple):
    """A regex that captures a secret in ``group``, which must end where the match ends.

    Matches whose secret is shorter than ``min_length`` are dropped.
    """

    kind: str
    regex: str
    group: int
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    SecretPattern("hex", "[0-9a-f]{16,}", 0, 16),
)
PATTERN_KINDS = tuple(pattern.kind for pattern in SECRET_PATTERNS)
SECRET_KINDS = (*PATTERN_KINDS, "random")

FALSE_DISCOVERY_RATE = 0.01

_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
# No encoding mixes "+/" with "_-". For tokens that do, test the runs that use one of these symbol sets or neither.
_ENCODED_RUN_PATTERNS = ("[A-Za-z0-9+/]{16,}", "[A-Za-z0-9_-]{16,}", "[A-Za-z0-9]{16,}")
# Skip plain words: a token only counts as encoded if it has a digit or a lowercase-to-uppercase transition.
_ENCODED_HINT_PATTERN = "[0-9]|[a-z][A-Z]"


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs, for each row.

    Positions are 0-based code point offsets with an exclusive end. Spans are sorted by start, then in
    ``SECRET_KINDS`` order; spans of different kinds may overlap. Each of the ``SECRET_PATTERNS`` contributes its
    leftmost non-overlapping matches. In addition, every token of 16 or more characters is a ``random`` span unless
    the test battery classifies it as non-random or it is a plain word (no digit and no lowercase-to-uppercase
    transition). For a token that fits no single encoding alphabet, such as a path containing a key, each run of 16
    or more characters that does fit one is tested; overlapping random runs are merged into one span.
    ``false_discovery_rate`` bounds the expected fraction of truly random tokens among those classified as non-random.

    An ``assign`` span covers only the value or, with ``whole_matches``, starts at the preceding keyword.
    Null or empty text has no spans. Document ids are passed through, so they may be null or duplicated.
    """
    texts = select_texts(docs)
    thresholds = _fit_thresholds(texts, false_discovery_rate)
    return texts.selectExpr(
        "doc_id", f"{_find_spans('text', thresholds, whole_matches)} AS spans"
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns of ``docs``.

    Overlapping or adjacent spans become a single placeholder. Null text and text without secrets are unchanged.
    """
    thresholds = _fit_thresholds(select_texts(docs), false_discovery_rate)
    redacted = let(
        f"IF(size(spans) = 0, text, {_redact_spans(TEXT_EXPR, placeholder)})",
        spans=_find_spans(TEXT_EXPR, thresholds),
    )
    return transform_preserving_columns(
        docs, lambda df: df.withColumn("text", expr(redacted))
    )


def _fit_thresholds(
    texts: DataFrame, false_discovery_rate: float
) -> RandomnessThresholds:
    tokens = texts.selectExpr(
        f"explode(regexp_extract_all(text, '{_TOKEN_PATTERN}', 0)) AS token"
    )
    candidates = tokens.selectExpr(
        f"inline({_extract_candidates('token', 'bigint(length(token))')})"
    )
    scores = candidates.where(f"value RLIKE '{_ENCODED_HINT_PATTERN}'").selectExpr(
        f"inline(array({score_randomness('value')}))"
    )
    return RandomnessThresholds.fit(scores, false_discovery_rate)


def _find_spans(
    text: Sql, thresholds: RandomnessThresholds, whole_matches: bool = False
) -> Sql:
    start = "hit.match_start" if whole_matches else "hit.end - length(hit.value)"
    pattern_spans = ", ".join(
        f"transform(filter({_find_regex_matches(text, regex, group)}, hit -> length(hit.value) >= {min_length}),"
        f" hit -> named_struct('start', {start}, 'kind', {kind_index}, 'end', hit.end))"
        for kind_index, (_, regex, group, min_length) in enumerate(SECRET_PATTERNS)
    )
    span_fields = f"'kind', array({', '.join(map(literal, SECRET_KINDS))})[span.kind], 'start', span.start, 'end', span.end"
    return f"transform(sort_array(concat({pattern_spans}, {_find_random_spans(text, thresholds)})), span -> named_struct({span_fields}))"


def _find_random_spans(text: Sql, thresholds: RandomnessThresholds) -> Sql:
    """Build an expression for the spans of random-looking runs, merging those that overlap.

    Starts and ends are sorted independently, so a merged span stops wherever an end precedes the next start.
    """
    candidates = f"flatten(transform({_find_regex_matches(text, _TOKEN_PATTERN, 0)}, token -> {_extract_candidates('token.value', 'token.end')}))"
    merged_starts = (
        "filter(starts, (start, place) -> place = 0 OR get(ends, place - 1) < start)"
    )
    merged_ends = "filter(ends, (stop, place) -> place = size(ends) - 1 OR stop < get(starts, place + 1))"
    span = f"named_struct('start', start, 'kind', {SECRET_KINDS.index('random')}, 'end', stop)"
    return let(
        f"zip_with({merged_starts}, {merged_ends}, (start, stop) -> {span})",
        hits=f"filter({candidates}, hit -> hit.value RLIKE '{_ENCODED_HINT_PATTERN}' AND {thresholds.is_random('hit.value')})",
        starts="sort_array(transform(hits, hit -> hit.end - length(hit.value)))",
        ends="sort_array(hits.end)",
    )


def _extract_candidates(token: Sql, end: Sql) -> Sql:
    """Build an expression for the ``value`` and ``end`` of each candidate secret in a token.

    Uses the whole token if it fits one encoding alphabet, otherwise each of its ``_ENCODED_RUN_PATTERNS`` matches.
    """
    runs = f"array_distinct(concat({', '.join(_find_regex_matches(token, regex, 0) for regex in _ENCODED_RUN_PATTERNS)}))"
    shifted_runs = f"transform({runs}, run -> named_struct('value', run.value, 'end', origin + run.end))"
    whole_token = f"array(named_struct('value', {token}, 'end', {end}))"
    token_runs = let(shifted_runs, origin=f"{end} - length({token})")
    return f"IF({token} RLIKE '[+/]' AND {token} RLIKE '[_-]', {token_runs}, {whole_token})"


def _find_regex_matches(text: Sql, regex: str, group: int) -> Sql:
    """Build an expression for the ``value``, ``match_start`` and ``end`` of every regex match.

    End offsets are the cumulative sum of match and gap lengths.
    """
    pattern = literal(regex)
    gaps = f"slice(split({text}, {pattern}), 1, size(found))"
    ends = array_cumsum(
        f"zip_with({gaps}, found, (gap, whole) -> length(gap) + length(whole))"
    )
    values = f"regexp_extract_all({text}, {pattern}, {group})" if group else "found"
    match_struct = "named_struct('value', value, 'match_start', stops[place] - length(found[place]), 'end', stops[place])"
    matches = let(f"transform({values}, (value, place) -> {match_struct})", stops=ends)
    return let(
        f"IF(size(found) = 0, array(), {matches})",
        found=f"regexp_extract_all({text}, {pattern}, 0)",
    )


def _redact_spans(text: Sql, placeholder: str) -> Sql:
    """Build an expression that replaces the text covered by ``spans`` with ``placeholder``.

    Starts and ends are sorted independently, so text is kept exactly where an end precedes the next start.
    """
    gap_starts = "concat(array(0L), sort_array(spans.end))"
    gap_ends = "concat(spans.start, array(bigint(size(letters))))"
    gaps = f"zip_with({gap_starts}, {gap_ends}, (resume, stop) -> named_struct('start', resume, 'length', stop - resume))"
    retained_gaps = (
        f"filter({gaps}, (gap, place) -> gap.length > 0 OR place IN (0, size(spans)))"
    )
    substrings = f"transform({retained_gaps}, gap -> array_join(slice(letters, int(gap.start) + 1, int(gap.length)), ''))"
    return let(
        f"array_join({substrings}, {literal(placeholder)})",
        letters=f"split({text}, '')",
    )
