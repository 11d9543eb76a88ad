"""Quality rules kept as a ledger of failure bits.

Measuring texts is the expensive part, so it is done once: the ledger holds each document's measurements
and one bit per failed rule. A policy is only a mask over those bits. Trying another policy, or asking what
each rule contributes, never reads a text again. Everything here runs as built-in expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.frames import WORD, text_or_empty

# When each rule fails. A rule's bit is its place here, so new rules go at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "mostly_repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_capitals > word_chars",
    "few_letters": "2 * n_letters < word_chars",
    "some_repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "unfinished_lines": "2 * n_finished_lines < n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {rule: 1 << place for place, rule in enumerate(RULES)}

_SAME_PHRASE = " AND ".join(
    f"phrase.{word} = get(phrases, {{0}}).{word}" for word in ("one", "two", "three")
)
_MEASUREMENTS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": f"""size(array_distinct(flatten(transform(
        filter(phrases, (phrase, i) -> {_SAME_PHRASE.format("i - 1")} OR {_SAME_PHRASE.format("i + 1")}),
        phrase -> array(phrase.place, phrase.place + 1, phrase.place + 2)))))""",
    "n_lines": "size(lines)",
    "n_finished_lines": r"size(filter(lines, line -> right(line, 8) RLIKE r'[\p{Po}\p{Pe}\p{Pf}]\s*$'))",
    "n_letters": r"length(regexp_replace(text, r'[^\p{L}\p{M}]+', ''))",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Whether a row of the ledger fails none of this policy's rules."""
        return F.col("failed_bits").bitwiseAND(self.mask) == 0


BASE = Policy("base-1", ("too_short", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "symbols",
        "word_length",
        "mostly_repeated_lines",
        "shouting",
        "few_letters",
    ),
)
STRICT = Policy(
    "strict-1", (*STANDARD.rules, "some_repeated_lines", "unfinished_lines", "too_long")
)


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write ``doc_id``, the measurements and ``failed_bits`` of every document to a new table, and return it.

    Words are separated by ASCII white space. ``n_dup_lines`` counts lines with a word that equal an earlier line,
    and ``n_repeat_words`` the words in phrases of three that the text has more than once. Null and empty texts
    measure zero throughout and fail only ``too_short``. Long texts are measured whole; repeated rows stay repeated.
    """
    ledger = _evaluate_rules(
        docs.select(F.col("doc_id").alias("row"), text_or_empty().alias("text"))
    )
    ledger.withColumnRenamed("row", "doc_id").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with ``kept`` and the ``policy`` version that decided it."""
    return ledger.withColumns({"kept": policy.keeps(), "policy": F.lit(policy.version)})


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps, in one pass without a shuffle or a stored ledger."""
    ledger = _evaluate_rules(
        docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    )
    # A filter pushed below this generator would measure each text once for every rule.
    return (
        ledger.select("row", F.explode(F.array(policy.keeps())).alias("kept"))
        .filter("kept")
        .select("row.*")
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE, STANDARD, STRICT)
) -> DataFrame:
    """What each ``rule`` does within each ``policy``, from the counts of distinct bit patterns.

    ``n_kept`` is what the whole policy keeps and ``n_failed`` what fails the rule. ``n_regained`` documents with
    ``words_regained`` words would be kept without it. ``always_with`` holds the bits of the policy's other rules
    that fail whenever this one does, any of which makes it redundant; it is null if the rule never fails.
    """
    patterns = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    cases = [
        F.struct(*map(F.lit, (policy.version, rule, policy.mask, RULE_BITS[rule])))
        for policy in policies
        for rule in policy.rules
    ]
    cases = F.array(*cases).cast(
        "ARRAY<STRUCT<policy: STRING, rule: STRING, mask: BIGINT, bit: BIGINT>>"
    )
    return (
        patterns.select("*", F.inline(cases))
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(IF(failed_bits & mask = 0, docs, 0)) AS n_kept"),
            F.expr("sum(IF(failed_bits & bit != 0, docs, 0)) AS n_failed"),
            F.expr("sum(IF(failed_bits & mask = bit, docs, 0)) AS n_regained"),
            F.expr("sum(IF(failed_bits & mask = bit, words, 0)) AS words_regained"),
            F.expr(
                "bit_and(failed_bits & mask & ~bit) FILTER (WHERE failed_bits & bit != 0) AS always_with"
            ),
        )
    )


def _evaluate_rules(texts: DataFrame) -> DataFrame:
    """``row``, the measurements of ``text`` and ``failed_bits``."""
    split = texts.selectExpr(
        "*",
        f"regexp_extract_all(text, r'{WORD}', 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD}') AS lines",
    )
    count = F.greatest(F.size("words") - 2, F.lit(0))
    words = [
        F.slice("words", first, count).alias(name)
        for first, name in enumerate(("one", "two", "three"), 1)
    ]
    places = F.slice(F.sequence(F.lit(0), count), 1, count).alias("place")
    # Sorting brings equal phrases side by side.
    phrased = split.withColumn("phrases", F.sort_array(F.arrays_zip(*words, places)))
    measured = phrased.selectExpr(
        "row", *(f"bigint({sql}) AS {name}" for name, sql in _MEASUREMENTS.items())
    )
    failed = " | ".join(
        f"IF({fails}, {RULE_BITS[rule]}L, 0L)" for rule, fails in RULES.items()
    )
    return measured.selectExpr("*", f"{failed} AS failed_bits")
