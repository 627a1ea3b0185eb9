"""Information-theoretic sanitisation of personal data (PII), using only DataFrame operations.

Protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in the
corpus, plus any caller-supplied terms. Masking an entity is not enough if it can be inferred from
another word. A term's disclosure risk for an entity is their corpus-wide pointwise mutual
information, normalised by the entity's information content: 0 if the term is uninformative, 1 if it
identifies the entity (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization", 2016). Separate thresholds determine which terms are generalised or removed.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    forall,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cabstand.llm import spans
from cabstand.llm.frames import (
    to_keyed_rows,
    eval_once,
    materialize,
    select_texts,
    replace_text,
)
from cabstand.operators.joins import join_aggregate

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
SPAN_KINDS = (*IDENTIFIER_KINDS, "protected", "removed", "generalised")

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}+"
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@dataclass(frozen=True)
class PrivacyPolicy:
    """Disclosure thresholds and terms to protect in addition to the built-in identifiers.

    A term and an entity co-occur if they appear anywhere in the same document. Every such pair is
    scored. To discount pairs with low support, P(entity | term) is estimated with a pseudocount of
    `smoothing` texts in which the term is uninformative. Duplicate texts do not add support.
    """

    protected_terms: tuple[str, ...] = ()
    generalise_from: float = 0.8
    remove_from: float = 0.95
    smoothing: float = 0.5


def find_personal_data(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (`kind`, `start`, `end`).

    Spans are sorted by start, then in `SPAN_KINDS` order. Identifier kinds are detected
    independently, so their spans may overlap. Every occurrence of a risky term is flagged in the
    documents where it co-occurs with the entity it discloses, so documents without entities have no
    spans. Neither do null or empty texts. Duplicate rows and null ids count as documents, and each
    produces an output row.
    Long texts are scanned in full, extra columns are ignored, and empty input produces no rows.
    """
    annotated = _annotate_spans(select_texts(documents), policy)
    output_spans = transform(
        "spans", lambda span: struct(span.kind, span.start, span.end)
    )
    return annotated.select("key.doc_id", output_spans.alias("spans"))


def sanitize(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Redact the spans detected by `find_personal_data`, preserving all rows and columns.

    Entities are replaced with their kind, such as `[EMAIL]`, generalised terms with `[NAME]`,
    `[NUMBER]` or `[WORD]`, and removed terms with an empty string. Texts without spans, including
    null texts, are unchanged.
    """
    redacted_text = spans.replace(
        col("row.text"), col("spans"), lambda span: span.substitute
    )
    return replace_text(
        _annotate_spans(documents, policy), when(size("spans") > 0, redacted_text)
    )


def _annotate_spans(documents: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Add sorted `spans` to `to_keyed_rows` output.

    Only texts that contain an entity are materialized or shuffled.
    """
    keyed_rows = to_keyed_rows(documents)
    corpus = select_texts(documents)
    has_entity = size(_extract_entities(coalesce("row.text", lit("")), policy)) > 0
    sensitive_rows = materialize(keyed_rows.filter(has_entity), "sensitive")
    text_summaries = materialize(
        _summarize_distinct_texts(sensitive_rows, policy), "contents"
    )
    pairs = materialize(
        _build_entity_term_pairs(corpus, text_summaries, policy), "pairs"
    )
    risky_pairs = materialize(_filter_risky_pairs(pairs, policy), "revealing")

    term_risks = (
        pairs.join(risky_pairs, ["entity", "term"])
        .groupBy("digest", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("digest")
        .agg(
            map_from_entries(collect_list(struct("term", "disclosure"))).alias("risks")
        )
    )
    entities = text_summaries.select("digest", col("mentions.span").alias("entities"))
    findings = materialize(entities.join(term_risks, "digest", "left"), "findings")
    combined_spans = _drop_terms_inside_entities(
        concat("entities", _find_term_spans(col("row.text"), policy))
    )
    sorted_spans = when(col("risks").isNotNull(), combined_spans).otherwise(
        sort_array("entities")
    )
    annotated = sensitive_rows.join(findings, col("key.digest") == col("digest"))
    clean_rows = keyed_rows.filter(~has_entity).withColumn("spans", array())
    return annotated.select("key", "row", sorted_spans.alias("spans")).unionByName(
        clean_rows
    )


def _summarize_distinct_texts(
    sensitive_rows: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Return the `digest`, number of `copies`, entity `mentions` and `terms` per distinct text."""
    distinct_texts = sensitive_rows.groupBy(col("key.digest").alias("digest")).agg(
        count("*").alias("copies"), first("row.text").alias("text")
    )
    text = col("text")
    return distinct_texts.select(
        "digest",
        "copies",
        _extract_entities(text, policy).alias("mentions"),
        _extract_terms(text).alias("terms"),
    )


def _extract_entities(text: Column, policy: PrivacyPolicy) -> Column:
    def find_mentions(
        kind: str,
        pattern: str,
        prefilter: Column,
        is_valid: Callable[[Column], Column] = isnotnull,
        normalize: Callable[[Column], Column] = lower,
    ) -> Column:
        def build_mention(match: Column) -> Column:
            span = _build_span(match, lit(kind), lit(f"[{kind.upper()}]"))
            entity_id = xxhash64(lit(kind), normalize(match.value))
            return struct(span.alias("span"), entity_id.alias("entity"))

        valid_matches = F.filter(
            spans.find_matches(text, pattern), lambda match: is_valid(match.value)
        )
        return when(prefilter, transform(valid_matches, build_mention)).otherwise(
            array()
        )

    mention_arrays = [
        find_mentions("email", _PATTERNS["email"], text.contains("@")),
        find_mentions("ip", _PATTERNS["ip"], text.rlike(r"\.[0-9]"), _is_ip_address),
        find_mentions(
            "card", _PATTERNS["card"], lit(True), _is_card_number, _extract_digits
        ),
        find_mentions(
            "phone",
            _PATTERNS["phone"],
            text.contains("+"),
            _is_phone_number,
            _extract_digits,
        ),
    ]
    if protected_terms := sorted(
        filter(None, policy.protected_terms), key=len, reverse=True
    ):
        alternation = "|".join(map(re.escape, protected_terms))
        pattern = (
            f"(?iu)(?<!{_TERM_CHAR_PATTERN})(?:{alternation})(?!{_TERM_CHAR_PATTERN})"
        )
        mention_arrays.append(find_mentions("protected", pattern, lit(True)))
    return concat(*mention_arrays)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(_extract_digits(value)).between(12, 19), checksum % 10 == 0)


def _build_span(match: Column, kind: Column, replacement: Column) -> Column:
    """Build a span struct, with fields ordered so that it sorts by start and then by kind."""
    return struct(
        match.start.alias("start"),
        array_position(lit(list(SPAN_KINDS)), kind).alias("rank"),
        match.end.alias("end"),
        kind.alias("kind"),
        replacement.alias("substitute"),
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _build_entity_term_pairs(
    corpus: DataFrame, text_summaries: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Return co-occurring `entity` and `term` pairs that could be risky, with their frequencies.

    Entities that occur in exactly the same texts have the same disclosure scores, so only one
    representative is kept. This avoids a quadratic self-join on long address lists.
    """
    num_documents = float(corpus.count())
    corpus_terms = corpus.select(explode(_extract_terms(col("text"))).alias("term"))
    term_doc_counts = corpus_terms.groupBy("term").agg(count("*").alias("with_term"))
    text_terms = text_summaries.select("digest", explode("terms").alias("term"))

    entity = explode(array_distinct("mentions.entity")).alias("entity")
    text_entities = text_summaries.select("digest", "copies", entity)
    entity_doc_counts = (
        text_entities.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), bit_xor("digest").alias("texts"))
        .groupBy("with_entity", "texts")
        .agg(F.min("entity").alias("entity"))
        .withColumn("prior", col("with_entity") / num_documents)
    )
    # Prune terms too common to reach the threshold even if they occur in all the entity's documents.
    max_disclosure = _disclosure_score(
        greatest(col("with_entity") / col("with_term"), col("prior"))
    )
    return (
        join_aggregate(text_entities, entity_doc_counts, "entity")
        .join(join_aggregate(text_terms, term_doc_counts, "term"), "digest")
        .filter(max_disclosure >= policy.generalise_from)
        .select("digest", "copies", "entity", "prior", "term", "with_term")
    )


def _filter_risky_pairs(pairs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return the `entity` and `term` pairs whose `disclosure` reaches `policy.generalise_from`."""
    pair_counts = pairs.groupBy("entity", "prior", "term", "with_term").agg(
        F.sum("copies").alias("both"), count("*").alias("support")
    )
    # Scale the pseudocount by the mean copies per text, so duplicates cannot outweigh the smoothing.
    pseudocount = policy.smoothing * col("both") / col("support")
    posterior = (col("both") + pseudocount * col("prior")) / (
        col("with_term") + pseudocount
    )
    scored = pair_counts.select(
        "entity", "term", _disclosure_score(posterior).alias("disclosure")
    )
    return scored.filter(col("disclosure") >= policy.generalise_from)


def _disclosure_score(posterior: Column) -> Column:
    """Return the fraction of an entity's information disclosed by raising `prior` to `posterior`."""
    return 1 - try_divide(log(posterior), log("prior"))


def _find_term_spans(text: Column, policy: PrivacyPolicy) -> Column:
    def lookup_risk(word: Column) -> Column:
        return try_element_at("risks", lower(word.value))

    def build_term_span(word: Column) -> Column:
        placeholder = (
            when(word.value.rlike(r"^\p{N}"), "[NUMBER]")
            .when(word.value.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )
        removal_span = when(
            lookup_risk(word) >= policy.remove_from,
            _build_span(word, lit("removed"), lit("")),
        )
        return removal_span.otherwise(
            _build_span(word, lit("generalised"), placeholder)
        )

    risky_words = F.filter(
        spans.find_matches(text, _TERM_PATTERN),
        lambda word: lookup_risk(word).isNotNull(),
    )
    return transform(risky_words, build_term_span)


def _drop_terms_inside_entities(all_spans: Column) -> Column:
    """Sort the spans and drop term spans that are contained in an entity span."""

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            is_entity = ~span.kind.isin("removed", "generalised")
            return is_entity | (span.end > coalesce(get(max_ends, index - 1), lit(0)))

        return F.filter(sorted_spans, should_keep)

    def scan_and_filter(sorted_spans: Column) -> Column:
        return eval_once(
            spans.prefix_scan(sorted_spans.end, greatest),
            lambda max_ends: filter_spans(sorted_spans, max_ends),
        )

    return eval_once(sort_array(all_spans), scan_and_filter)
