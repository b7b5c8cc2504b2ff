"""Detect and redact personal data (PII) and the terms that could re-identify it after redaction.

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers,
and any names supplied by the caller. Nearby terms are then scored from corpus statistics. An entity
in `n(e)` of `N` documents has information content `log(N / n(e))`, and its pointwise mutual
information (PMI) with a term is `log(N * n(e, t) / (n(e) * n(t)))`. The term's disclosure score is
the PMI divided by the information content. It is 1 for a term that only occurs near the entity.

Near an entity, every high-scoring term is redacted, as it could be used to find another copy of the
passage. Elsewhere, a term is only redacted if it co-occurs with an entity in several contexts.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    log,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from linkloom.llm.arrays import depth, unique_row_indices, concat_ranges
from linkloom.llm.key_filter import BloomFilter
from linkloom.llm.tasks import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    with_computed_columns,
    join_on_row_key,
    keyed_texts,
    take_row_keys,
    scan,
    checkpoint_and_free_shuffle,
    clean_text_column,
)
from linkloom.llm.words import ALPHANUMERIC, RollingHash, TokenizedTexts
from linkloom.operators.skew import skew_lookup_join
from linkloom.scratch import temporary_tables

BASE_KINDS = ("email", "ip", "card", "phone")
NAME = "name"
REMOVED = "term"
GENERALISED = "hint"
KINDS = (*BASE_KINDS, NAME, REMOVED, GENERALISED)

# A term co-occurs with an entity if it is within this many words of it.
CONTEXT_WINDOW_WORDS = 10

_SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, kind STRING, start BIGINT, end BIGINT, term STRING, is_beside BOOLEAN"


def _extract_digits(found: re.Match) -> list[int]:
    return [int(character) for character in found[0] if character.isdigit()]


def _is_ip(found: re.Match) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found[0].split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: re.Match) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


class _EntityRule(NamedTuple):
    """A detection rule: a cheap prefilter regex (`sign`), the full `pattern` and a validator."""

    kind: str
    sign: str
    pattern: str
    accepts: Callable[[re.Match], object]


# The optional domain and the lookbehind do not affect the results. They stop the regex engine from
# retrying at every character of a long run of letters or digits.
_BASE_RULES = (
    _EntityRule(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda found: found[1],
    ),
    _EntityRule("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip),
    _EntityRule("card", "[0-9][ 0-9-]{11}", "[0-9](?:[ -]?[0-9])+", _is_card),
    _EntityRule(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
)


class _Mention(NamedTuple):
    row: int
    kind: str
    start: int
    end: int
    value: str


def compute_disclosure_scores(
    documents: DataFrame,
    *,
    names: Sequence[str] = (),
    reach: int = CONTEXT_WINDOW_WORDS,
    min_contexts: int = 2,
) -> DataFrame:
    """Return each `term`, its hash `key` and its maximum `disclosure` score over all entities.

    A term and an entity co-occur in a document if they are within `reach` words of each other.
    `lone_disclosure` only considers entities that the term co-occurs with in at least
    `min_contexts` distinct contexts, and is null if there are none: a single context, however often
    it is duplicated, does not show that a term identifies an entity. Every row counts as a
    document, including duplicate and empty rows.
    """
    rules = _build_rules(names)
    texts = documents.select(clean_text_column().alias("text"))
    with temporary_tables(documents.sparkSession):
        schema = "entity STRING, term STRING, key BIGINT, context BIGINT"
        cooccurrences = scan(
            texts,
            schema,
            lambda batch: _extract_cooccurrences(batch["text"], rules, reach),
        )
        counts = cooccurrences.groupBy("entity", "term", "key").agg(
            count("*").alias("n_both"), count_distinct("context").alias("contexts")
        )
        counts, is_entity = checkpoint_and_free_shuffle(counts), col("term").isNull()
        entity_counts = counts.filter(is_entity).select(
            "entity", col("n_both").alias("n_entity")
        )
        pairs = counts.filter(~is_entity)

        term_counts = _document_frequencies(texts, BloomFilter(pairs, "key"))
        pairs = skew_lookup_join(
            checkpoint_and_free_shuffle(skew_lookup_join(pairs, term_counts, "key")),
            entity_counts,
            "entity",
        )
        n_documents = float(documents.count())
        information_content = log(n_documents / col("n_entity"))
        pmi = information_content + log(col("n_both") / col("n_term"))
        score = try_divide(pmi, information_content)
        term_scores = pairs.groupBy("term", "key").agg(
            F.max(score).alias("disclosure"),
            F.max(when(col("contexts") >= min_contexts, score)).alias(
                "lone_disclosure"
            ),
        )
        return checkpoint_and_free_shuffle(term_scores, result=True)


def find_personal_data(
    documents: DataFrame,
    disclosure: DataFrame | None = None,
    *,
    names: Sequence[str] = (),
    reach: int = CONTEXT_WINDOW_WORDS,
    generalise_from: float = 0.8,
    remove_from: float = 0.95,
) -> DataFrame:
    """Add a `spans` column that locates every entity and every term with a high disclosure score.

    Spans have a `kind`, `start` and `end` (code points, end exclusive) and are sorted by start,
    then kind. A term gets kind `term` if it scores at least `remove_from`, or else `hint` if it
    scores at least `generalise_from`. Terms more than `reach` words from any entity are scored by
    `lone_disclosure`. Spans of different entity kinds may overlap. If the `disclosure` table is not
    provided, it is computed from these documents.

    Null and empty texts have no spans. Each row gets the spans of its own full text, regardless of
    its id. An existing `spans` column is replaced, and empty input gives empty output.
    """
    rules = _build_rules(names)
    with temporary_tables(documents.sparkSession):
        if disclosure is None:
            disclosure = compute_disclosure_scores(documents, names=names, reach=reach)
        risky_terms = disclosure.filter(col("disclosure") >= generalise_from)
        term_filter = BloomFilter(
            risky_terms.filter(col("lone_disclosure") >= generalise_from), "key"
        )
        raw_spans = scan(
            keyed_texts(documents),
            _SPAN_SCHEMA,
            lambda batch: _extract_spans(batch, rules, term_filter, reach),
        )
        raw_spans = checkpoint_and_free_shuffle(raw_spans)

        score = when(col("is_beside"), col("disclosure")).otherwise(
            col("lone_disclosure")
        )
        term_kind = when(score >= remove_from, REMOVED).when(
            score >= generalise_from, GENERALISED
        )
        candidates = raw_spans.filter(col("kind").isNull())
        term_spans = (
            skew_lookup_join(candidates, risky_terms, "term")
            .withColumn("kind", term_kind)
            .select(raw_spans.columns)
        )
        spans = raw_spans.union(term_spans).filter(col("kind").isNotNull())

        kind_order = array_position(lit(list(KINDS)), col("kind")).alias("order")
        sorted_spans = sort_array(
            collect_set(struct("start", kind_order, "end", "kind"))
        )
        spans_column = transform(
            sorted_spans, lambda span: span.dropFields("order")
        ).alias("spans")
        spans_by_row = checkpoint_and_free_shuffle(
            spans.groupBy(*ROW_KEY).agg(spans_column), result=True
        )
    return join_on_row_key(documents, spans_by_row, spans=array())


def redact_personal_data(found: DataFrame) -> DataFrame:
    """Redact the `text` of rows from `find_personal_data`. Rows without spans are unchanged.

    An entity is replaced with a placeholder such as `[EMAIL]`, and a `term` is removed. A `hint` is
    generalised to `[NUMBER]`, `[NAME]` or `[WORD]`. Overlapping spans are merged and take the kind
    of the first span.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array, is_null: pa.Array) -> Columns:
        redacted = list(map(_redact_text, texts.to_pylist(), spans.to_pylist()))
        return [pa.array(redacted, pa.string(), mask=is_null)]

    inputs = clean_text_column(), col("spans"), col("text").isNull()
    return with_computed_columns(found, "text STRING", redact_batch, *inputs)


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            span_text = text[span["start"] : span["end"]]
            parts += [
                text[cursor : span["start"]],
                _replacement(span["kind"], span_text),
            ]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _replacement(kind: str, span_text: str) -> str:
    if kind == GENERALISED:
        kind = (
            "number" if span_text.isdigit() else NAME if span_text.istitle() else "word"
        )
    return "" if kind == REMOVED else f"[{kind.upper()}]"


def _build_rules(names: Sequence[str]) -> tuple[_EntityRule, ...]:
    names_pattern = "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    )
    if not names_pattern:
        return _BASE_RULES
    return (
        *_BASE_RULES,
        _EntityRule(NAME, "", rf"(?i)(?<!\w)(?:{names_pattern})(?!\w)", bool),
    )


def _find_mentions(texts: pa.Array, rules: Sequence[_EntityRule]) -> list[_Mention]:
    """Return the leftmost, non-overlapping matches of each rule that pass its validator."""
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(r.sign for r in rules))
    )
    return [
        _Mention(row, rule.kind, *match.span(), match[0])
        for row, text in zip(
            candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist()
        )
        for rule in rules
        if re.search(rule.sign, text)
        for match in re.finditer(rule.pattern, text)
        if rule.accepts(match)
    ]


def _normalise_entity(mention: _Mention) -> str:
    """Return a canonical entity key that ignores case and card or phone number formatting."""
    is_number = mention.kind in ("card", "phone")
    value = re.sub("[^0-9]", "", mention.value) if is_number else mention.value.lower()
    return f"{mention.kind}:{value}"


def _context_windows(
    words: TokenizedTexts, mentions: list[_Mention], reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the half-open word range around each mention and a mask of non-entity words."""
    positions = np.array(
        [(mention.row, mention.start, mention.end) for mention in mentions], np.int64
    )
    rows, starts, ends = positions.reshape(-1, 3).T
    word_rows = words.rows() << 32
    word_starts, word_ends = words.code_points(np.arange(len(words)))
    start_words = np.searchsorted(
        word_rows + word_ends, (rows << 32) + starts, side="right"
    )
    end_words = np.searchsorted(word_rows + word_starts, (rows << 32) + ends)
    left = np.maximum(start_words - reach, words.offsets[rows])
    right = np.minimum(end_words + reach, words.offsets[rows + 1])
    return left, right, depth(start_words, end_words, len(words)) == 0


def _extract_cooccurrences(
    texts: pa.Array, rules: Sequence[_EntityRule], reach: int
) -> Iterator[Columns]:
    """For each text, yield one row per distinct entity and one per co-occurring entity-term pair."""
    mentions = _find_mentions(texts, rules)
    if not mentions:
        return
    matched_rows, rows = np.unique(
        [mention.row for mention in mentions], return_inverse=True
    )
    mentions = [
        mention._replace(row=row) for mention, row in zip(mentions, rows.tolist())
    ]
    entities = pa.array(map(_normalise_entity, mentions), pa.string())
    row_entity_keys = (rows << 32) + entities.dictionary_encode().indices.to_numpy()
    unique_idx = unique_row_indices(row_entity_keys)
    yield entities.take(unique_idx), *[pa.nulls(len(unique_idx))] * 3

    words = TokenizedTexts(texts.take(matched_rows), ALPHANUMERIC)
    hashes = words.hashes()
    left, right, is_non_entity = _context_windows(words, mentions, reach)
    word_idx = concat_ranges(left, right - left)
    mention_idx = np.repeat(np.arange(len(rows)), right - left)
    word_idx, mention_idx = (
        word_idx[is_non_entity[word_idx]],
        mention_idx[is_non_entity[word_idx]],
    )

    unique_idx = unique_row_indices(row_entity_keys[mention_idx], hashes[word_idx])
    word_idx = word_idx[unique_idx]
    mention_idx = mention_idx[unique_idx]
    context_hashes = RollingHash(hashes).between(left[mention_idx], right[mention_idx])
    keys = hashes[word_idx].view(np.int64)
    yield entities.take(mention_idx), words.strings(
        word_idx
    ), keys, context_hashes.view(np.int64)


def _document_frequencies(texts: DataFrame, term_filter: BloomFilter) -> DataFrame:
    """Count documents per term in `term_filter`, pre-aggregating in tasks before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        keys = words.hashes().view(np.int64)
        word_idx = term_filter.passing(keys)
        occurrences = pa.table({"key": keys[word_idx], "row": words.rows()[word_idx]})
        distinct = occurrences.group_by(["key", "row"], use_threads=False).aggregate([])
        yield np.unique(distinct["key"].to_numpy(), return_counts=True)

    partial_counts = scan(texts, "key BIGINT, n_term BIGINT", count_batch)
    return partial_counts.groupBy("key").agg(F.sum("n_term").alias("n_term"))


def _extract_spans(
    batch: pa.RecordBatch,
    rules: Sequence[_EntityRule],
    term_filter: BloomFilter,
    reach: int,
) -> Iterator[Columns]:
    """Yield the spans of entities, their context words and any words that pass `term_filter`."""
    mentions = _find_mentions(batch["text"], rules)
    if mentions:
        rows, kinds, starts, ends, _ = zip(*mentions)
        yield *take_row_keys(batch, np.array(rows)), kinds, starts, ends, *[
            pa.nulls(len(rows))
        ] * 2

    words = TokenizedTexts(batch["text"], ALPHANUMERIC)
    left, right, is_non_entity = _context_windows(words, mentions, reach)
    in_context = depth(left, right, len(words)) > 0
    word_idx = np.union1d(
        np.flatnonzero(in_context), term_filter.passing(words.hashes())
    )
    word_idx = word_idx[is_non_entity[word_idx]]
    row_keys = take_row_keys(batch, words.locate(word_idx)[0])
    positions = words.code_points(word_idx)
    yield *row_keys, pa.nulls(len(word_idx)), *positions, words.strings(
        word_idx
    ), in_context[word_idx]
